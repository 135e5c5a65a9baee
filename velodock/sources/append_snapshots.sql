WITH ${valid_rows}
SELECT CAST(count(*) AS BIGINT) AS rows_written FROM valid
