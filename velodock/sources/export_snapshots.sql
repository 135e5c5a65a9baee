WITH ${valid_rows}
SELECT ingested_at_utc, strftime(ingested_at_utc AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS stamp,
       CAST(count(*) AS BIGINT) AS rows
FROM valid
GROUP BY ALL
