WITH ${zoned_rows}
SELECT * FROM latest
