WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, num_bikes_available, prior_bikes_available, minutes_since_prior_snapshot, depletion_velocity_per_min
FROM rates
