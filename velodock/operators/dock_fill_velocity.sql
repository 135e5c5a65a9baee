WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, num_docks_available, prior_docks_available, minutes_since_prior_snapshot, dock_fill_velocity_per_min
FROM rates
