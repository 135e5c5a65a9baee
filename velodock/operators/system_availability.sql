WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc,
       ${r4(CASE WHEN sum(total_operational_capacity) OVER (PARTITION BY ingested_at_utc) <> 0 THEN CAST(sum(total_bikes_available) OVER (PARTITION BY ingested_at_utc) AS DOUBLE) / sum(total_operational_capacity) OVER (PARTITION BY ingested_at_utc) END)} AS system_availability_pct
FROM zone_vals
