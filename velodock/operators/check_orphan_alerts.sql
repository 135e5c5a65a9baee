WITH ${zoned_rows}, ${alert_rules}
SELECT alert_id, station_id, ingested_at_utc, alert_type, num_bikes_available, num_docks_available,
       dispatch_priority_score
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM velocity v WHERE v.station_id = k.station_id AND v.ingested_at_utc = k.ingested_at_utc)
