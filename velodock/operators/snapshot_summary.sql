WITH ${valid_rows}
SELECT ingested_at_utc, CAST(count(*) AS BIGINT) AS stations,
       CAST(count(*) FILTER (WHERE NOT is_installed OR NOT is_renting) AS BIGINT) AS offline,
       CAST(count(*) FILTER (WHERE is_critically_low_bikes) AS BIGINT) AS low_bikes,
       CAST(count(*) FILTER (WHERE is_critically_low_docks) AS BIGINT) AS low_docks
FROM valid GROUP BY ingested_at_utc
