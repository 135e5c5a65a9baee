WITH ${zoned_rows}, ${alert_rules}
SELECT *,
       CAST(row_number() OVER (ORDER BY est_minutes_to_empty ASC NULLS LAST, dispatch_priority_score DESC,
                               station_id, alert_id) AS INTEGER) AS queue_position
FROM keyed
WHERE epoch_us(ingested_at_utc) >= epoch_us(TIMESTAMPTZ '${as_of}') - 1800000000
  AND alert_severity IN ('critical', 'high')
