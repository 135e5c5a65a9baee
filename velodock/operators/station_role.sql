WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, depletion_velocity_per_min, station_role
FROM zoned
