WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, num_bikes_available, num_docks_available, prior_bikes_available, prior_docks_available, prior_ingested_at_utc, minutes_since_prior_snapshot
FROM prior_gap
