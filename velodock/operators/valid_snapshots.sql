WITH ${valid_rows}
SELECT * FROM valid
