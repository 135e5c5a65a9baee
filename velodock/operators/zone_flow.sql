WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc, avg_depletion_velocity, net_cluster_flow, min_est_minutes_to_empty,
       cluster_flow_direction
FROM zone_vals
