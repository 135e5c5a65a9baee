WITH ${zoned_rows}, ${alert_rules}
SELECT alert_id, station_id, ingested_at_utc, alert_type, num_bikes_available, num_docks_available,
       dispatch_priority_score
FROM keyed
WHERE alert_type IN ('CRITICAL_DRAIN', 'IMMINENT_EMPTY') AND num_bikes_available = 0
