WITH ${zoned_rows}
SELECT * FROM staged
