WITH ${zoned_rows}, ${alert_rules}
SELECT alert_id, station_id, ingested_at_utc, alert_type, num_bikes_available, num_docks_available,
       dispatch_priority_score
FROM keyed
WHERE ((alert_type = 'BIKE_SHORTAGE' AND num_bikes_available = 0)
       OR (alert_type = 'DOCK_OVERFLOW' AND num_docks_available = 0))
  AND dispatch_priority_score < 1
