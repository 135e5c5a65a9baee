zone_agg AS (
    SELECT neighborhood_cluster, ingested_at_utc, ingested_at_cdmx, snapshot_date, time_period, hour_of_day,
           CAST(count(DISTINCT station_id) AS BIGINT) AS total_stations,
           CAST(count(*) FILTER (WHERE is_critically_low_bikes) AS BIGINT) AS stations_low_bikes,
           CAST(count(*) FILTER (WHERE is_critically_low_docks) AS BIGINT) AS stations_low_docks,
           CAST(count(*) FILTER (WHERE station_role = 'source') AS BIGINT) AS source_stations,
           CAST(count(*) FILTER (WHERE station_role = 'sink') AS BIGINT) AS sink_stations,
           CAST(count(*) FILTER (WHERE station_role = 'neutral') AS BIGINT) AS neutral_stations,
           CAST(count(*) FILTER (WHERE velocity_status = 'critical_drain') AS BIGINT) AS critical_drain_stations,
           CAST(count(*) FILTER (WHERE velocity_status = 'moderate_drain') AS BIGINT) AS moderate_drain_stations,
           CAST(sum(num_bikes_available) AS BIGINT) AS total_bikes_available,
           CAST(sum(num_docks_available) AS BIGINT) AS total_docks_available,
           CAST(sum(total_operational_capacity) AS BIGINT) AS total_operational_capacity,
           avg(availability_pct) AS avg_pct, min(availability_pct) AS min_pct,
           avg(depletion_velocity_per_min) AS avg_v, sum(depletion_velocity_per_min) AS sum_v,
           min(est_minutes_to_empty) AS min_est
    FROM zoned
    GROUP BY ALL
),
zone_vals AS (
    SELECT *,
           ${r4(CASE WHEN total_operational_capacity <> 0 THEN CAST(total_bikes_available AS DOUBLE) / total_operational_capacity END)} AS cluster_availability_pct,
           ${r4(avg_pct)} AS avg_station_availability_pct,
           ${r4(min_pct)} AS min_station_availability_pct,
           ${r4(avg_v)} AS avg_depletion_velocity,
           ${r4(sum_v)} AS net_cluster_flow,
           (sign(min_est) * floor(abs(min_est) * 10.0 + 0.5000001) / 10.0 + 0.0) AS min_est_minutes_to_empty,
           CASE WHEN round(sum_v, 9) IS NULL THEN 'unknown'
                WHEN round(sum_v, 9) <= -1 THEN 'strong_outflow'
                WHEN round(sum_v, 9) <= -0.3 THEN 'mild_outflow'
                WHEN round(sum_v, 9) < 0.3 THEN 'balanced'
                WHEN round(sum_v, 9) >= 1 THEN 'strong_inflow'
                ELSE 'mild_inflow' END AS cluster_flow_direction
    FROM zone_agg
)
