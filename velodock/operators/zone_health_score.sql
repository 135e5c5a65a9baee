WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc,
       ${r4(0.5 * coalesce(cluster_availability_pct, 0.5) + 0.3 * (1 - CAST(stations_low_bikes AS DOUBLE) / total_stations) + 0.2 * least(greatest(1 + coalesce(avg_depletion_velocity, 0.0), 0.0), 1.0))} AS cluster_health_score
FROM zone_vals
