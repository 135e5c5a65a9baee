SELECT station_id, ingested_at_utc, availability_pct, dock_pct,
       coalesce(availability_pct < 0.10, false) AS is_critically_low_bikes,
       coalesce(dock_pct < 0.10, false) AS is_critically_low_docks
FROM station_snapshots
