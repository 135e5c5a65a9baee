WITH ${zoned_rows}
SELECT * FROM zoned
