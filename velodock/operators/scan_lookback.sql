WITH ${zoned_rows}
SELECT * FROM lookback
