WITH ${zoned_rows}
SELECT * FROM velocity
