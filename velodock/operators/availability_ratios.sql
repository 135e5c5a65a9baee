SELECT station_id, ingested_at_utc, num_bikes_available, num_docks_available,
       num_bikes_available + num_docks_available AS total_operational_capacity,
       CASE WHEN num_bikes_available + num_docks_available <> 0
            THEN round_even(CAST(num_bikes_available AS DOUBLE) / (num_bikes_available + num_docks_available) * 10000.0, 0) / 10000.0 + 0.0
       END AS availability_pct,
       CASE WHEN num_bikes_available + num_docks_available <> 0
            THEN round_even(CAST(num_docks_available AS DOUBLE) / (num_bikes_available + num_docks_available) * 10000.0, 0) / 10000.0 + 0.0
       END AS dock_pct
FROM station_snapshots
