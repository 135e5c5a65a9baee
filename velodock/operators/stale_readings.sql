SELECT station_id, ingested_at_utc, station_last_reported_utc,
       trunc((epoch_us(ingested_at_utc) - epoch_us(station_last_reported_utc)) / 60000000.0) > 15 AS is_stale_reading
FROM station_snapshots
