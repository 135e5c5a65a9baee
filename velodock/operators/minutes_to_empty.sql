WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, num_bikes_available, depletion_velocity_per_min, est_minutes_to_empty
FROM velocity
