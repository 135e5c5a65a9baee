WITH ${zoned_rows}
SELECT CAST(CAST(ingested_at_utc AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS partition_value,
       CAST(count(*) AS BIGINT) AS rows
FROM velocity
GROUP BY 1
