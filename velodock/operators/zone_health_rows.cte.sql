zone_health_rows AS (
SELECT neighborhood_cluster, ingested_at_utc, ingested_at_cdmx, snapshot_date, time_period, hour_of_day,
       total_stations, stations_low_bikes, stations_low_docks, source_stations, sink_stations, neutral_stations,
       critical_drain_stations, moderate_drain_stations, total_bikes_available, total_docks_available,
       total_operational_capacity, cluster_availability_pct, avg_station_availability_pct,
       min_station_availability_pct, avg_depletion_velocity, net_cluster_flow, min_est_minutes_to_empty,
       cluster_flow_direction,
       ${r4(0.5 * coalesce(cluster_availability_pct, 0.5) + 0.3 * (1 - CAST(stations_low_bikes AS DOUBLE) / total_stations) + 0.2 * least(greatest(1 + coalesce(avg_depletion_velocity, 0.0), 0.0), 1.0))} AS cluster_health_score,
       CAST(ceil(CAST(stations_low_bikes + stations_low_docks AS DOUBLE) / 3) AS BIGINT) AS recommended_truck_dispatches,
       ingested_at_utc = (SELECT max(ingested_at_utc) FROM zone_vals) AS is_latest_snapshot,
       ${r4(CASE WHEN sum(total_operational_capacity) OVER (PARTITION BY ingested_at_utc) <> 0 THEN CAST(sum(total_bikes_available) OVER (PARTITION BY ingested_at_utc) AS DOUBLE) / sum(total_operational_capacity) OVER (PARTITION BY ingested_at_utc) END)} AS system_availability_pct
FROM zone_vals
)
