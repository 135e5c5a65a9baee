SELECT station_id, ingested_at_utc,
       ingested_at_utc AT TIME ZONE 'America/Mexico_City' AS ingested_at_cdmx,
       CAST(hour(ingested_at_utc AT TIME ZONE 'America/Mexico_City') AS INTEGER) AS hour_of_day,
       CAST(dayofweek(ingested_at_utc AT TIME ZONE 'America/Mexico_City') + 1 AS INTEGER) AS day_of_week,
       strftime(ingested_at_utc AT TIME ZONE 'America/Mexico_City', '%Y-%m-%d') AS snapshot_date
FROM station_snapshots
