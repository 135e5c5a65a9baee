WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc, total_bikes_available, total_docks_available,
       total_operational_capacity, cluster_availability_pct, avg_station_availability_pct,
       min_station_availability_pct
FROM zone_vals
