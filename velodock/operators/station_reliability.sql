WITH readings AS (
    SELECT station_id,
           strftime(ingested_at_utc AT TIME ZONE 'America/Mexico_City', '%Y-%m-%d') AS snapshot_date,
           NOT (is_installed AND is_renting) AS offline,
           trunc((epoch_us(ingested_at_utc) - epoch_us(station_last_reported_utc)) / 60000000.0) > 15 AS stale,
           num_bikes_disabled
    FROM station_snapshots
)
SELECT station_id, snapshot_date,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE offline) AS BIGINT) AS offline_readings,
       CAST(count(*) FILTER (WHERE stale) AS BIGINT) AS stale_readings,
       ${r4(CAST(count(*) FILTER (WHERE offline) AS DOUBLE) / count(*))} AS offline_share,
       ${r4(CAST(count(*) FILTER (WHERE stale) AS DOUBLE) / count(*))} AS stale_share,
       ${r4(avg(num_bikes_disabled))} AS avg_bikes_disabled,
       max(num_bikes_disabled) AS max_bikes_disabled
FROM readings
GROUP BY station_id, snapshot_date
