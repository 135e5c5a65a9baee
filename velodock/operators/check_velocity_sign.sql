WITH ${zoned_rows}
SELECT station_id, ingested_at_utc, prior_ingested_at_utc, num_bikes_available, prior_bikes_available,
       depletion_velocity_per_min, 'velocity_sign_inconsistent_with_bike_delta' AS failure_reason
FROM velocity
WHERE prior_bikes_available IS NOT NULL AND depletion_velocity_per_min IS NOT NULL
  AND minutes_since_prior_snapshot BETWEEN 1 AND 30
  AND ((depletion_velocity_per_min < -0.001 AND num_bikes_available > prior_bikes_available)
       OR (depletion_velocity_per_min > 0.001 AND num_bikes_available < prior_bikes_available))
