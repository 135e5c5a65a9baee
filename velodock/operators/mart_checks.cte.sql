not_null_checks AS (
    SELECT 'staged_snapshots' AS table_name, 'station_id' AS column_name, CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS failing_rows FROM staged
    UNION ALL
    SELECT 'staged_snapshots' AS table_name, 'ingested_at_utc' AS column_name, CAST(count(*) FILTER (WHERE ingested_at_utc IS NULL) AS BIGINT) AS failing_rows FROM staged
    UNION ALL
    SELECT 'staged_snapshots' AS table_name, 'num_bikes_available' AS column_name, CAST(count(*) FILTER (WHERE num_bikes_available IS NULL) AS BIGINT) AS failing_rows FROM staged
    UNION ALL
    SELECT 'station_velocity' AS table_name, 'station_id' AS column_name, CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS failing_rows FROM velocity
    UNION ALL
    SELECT 'station_velocity' AS table_name, 'ingested_at_utc' AS column_name, CAST(count(*) FILTER (WHERE ingested_at_utc IS NULL) AS BIGINT) AS failing_rows FROM velocity
    UNION ALL
    SELECT 'station_velocity' AS table_name, 'velocity_status' AS column_name, CAST(count(*) FILTER (WHERE velocity_status IS NULL) AS BIGINT) AS failing_rows FROM velocity
    UNION ALL
    SELECT 'zoned_stations' AS table_name, 'neighborhood_cluster' AS column_name, CAST(count(*) FILTER (WHERE neighborhood_cluster IS NULL) AS BIGINT) AS failing_rows FROM zoned
    UNION ALL
    SELECT 'zoned_stations' AS table_name, 'station_role' AS column_name, CAST(count(*) FILTER (WHERE station_role IS NULL) AS BIGINT) AS failing_rows FROM zoned
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_type' AS column_name, CAST(count(*) FILTER (WHERE alert_type IS NULL) AS BIGINT) AS failing_rows FROM keyed
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_severity' AS column_name, CAST(count(*) FILTER (WHERE alert_severity IS NULL) AS BIGINT) AS failing_rows FROM keyed
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_label' AS column_name, CAST(count(*) FILTER (WHERE alert_label IS NULL) AS BIGINT) AS failing_rows FROM keyed
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'dispatch_priority_score' AS column_name, CAST(count(*) FILTER (WHERE dispatch_priority_score IS NULL) AS BIGINT) AS failing_rows FROM keyed
    UNION ALL
    SELECT 'zone_health' AS table_name, 'neighborhood_cluster' AS column_name, CAST(count(*) FILTER (WHERE neighborhood_cluster IS NULL) AS BIGINT) AS failing_rows FROM zone_health_rows
    UNION ALL
    SELECT 'zone_health' AS table_name, 'system_availability_pct' AS column_name, CAST(count(*) FILTER (WHERE system_availability_pct IS NULL) AS BIGINT) AS failing_rows FROM zone_health_rows
    UNION ALL
    SELECT 'zone_health' AS table_name, 'is_latest_snapshot' AS column_name, CAST(count(*) FILTER (WHERE is_latest_snapshot IS NULL) AS BIGINT) AS failing_rows FROM zone_health_rows
    UNION ALL
    SELECT 'ingestion_audit' AS table_name, 'audit_date' AS column_name, CAST(count(*) FILTER (WHERE audit_date IS NULL) AS BIGINT) AS failing_rows FROM audit
    UNION ALL
    SELECT 'ingestion_audit' AS table_name, 'hour_is_healthy' AS column_name, CAST(count(*) FILTER (WHERE hour_is_healthy IS NULL AND audit_status != 'in_progress') AS BIGINT) AS failing_rows FROM audit
    UNION ALL
    SELECT 'ingestion_audit' AS table_name, 'audit_status' AS column_name, CAST(count(*) FILTER (WHERE audit_status IS NULL) AS BIGINT) AS failing_rows FROM audit
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'ingested_at_utc' AS column_name, CAST(count(*) FILTER (WHERE ingested_at_utc IS NULL) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'system_availability_pct' AS column_name, CAST(count(*) FILTER (WHERE system_availability_pct IS NULL) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'empty_stations' AS column_name, CAST(count(*) FILTER (WHERE empty_stations IS NULL) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'full_stations' AS column_name, CAST(count(*) FILTER (WHERE full_stations IS NULL) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'is_latest_snapshot' AS column_name, CAST(count(*) FILTER (WHERE is_latest_snapshot IS NULL) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'latest_station_state' AS table_name, 'station_id' AS column_name, CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS failing_rows FROM latest_state_rows
    UNION ALL
    SELECT 'latest_station_state' AS table_name, 'station_status' AS column_name, CAST(count(*) FILTER (WHERE station_status IS NULL) AS BIGINT) AS failing_rows FROM latest_state_rows
),
range_checks AS (
    SELECT 'rebalancing_alerts' AS table_name, 'dispatch_priority_score' AS column_name, CAST(count(*) FILTER (WHERE dispatch_priority_score < 0 OR dispatch_priority_score > 1) AS BIGINT) AS failing_rows FROM keyed
    UNION ALL
    SELECT 'zone_health' AS table_name, 'cluster_health_score' AS column_name, CAST(count(*) FILTER (WHERE cluster_health_score < 0 OR cluster_health_score > 1) AS BIGINT) AS failing_rows FROM zone_health_rows
    UNION ALL
    SELECT 'zone_health' AS table_name, 'system_availability_pct' AS column_name, CAST(count(*) FILTER (WHERE system_availability_pct < 0 OR system_availability_pct > 1) AS BIGINT) AS failing_rows FROM zone_health_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'system_availability_pct' AS column_name, CAST(count(*) FILTER (WHERE system_availability_pct < 0 OR system_availability_pct > 1) AS BIGINT) AS failing_rows FROM kpi_rows
    UNION ALL
    SELECT 'system_kpis' AS table_name, 'pipeline_uptime_24h' AS column_name, CAST(count(*) FILTER (WHERE pipeline_uptime_24h < 0 OR pipeline_uptime_24h > 1) AS BIGINT) AS failing_rows FROM kpi_rows
),
unique_checks AS (
    SELECT 'system_kpis' AS table_name, 'ingested_at_utc' AS column_name, strftime(ingested_at_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS value, CAST(count(*) AS BIGINT) AS occurrences FROM kpi_rows WHERE ingested_at_utc IS NOT NULL GROUP BY strftime(ingested_at_utc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') HAVING count(*) > 1
    UNION ALL
    SELECT 'latest_station_state' AS table_name, 'station_id' AS column_name, CAST(station_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM latest_state_rows WHERE station_id IS NOT NULL GROUP BY CAST(station_id AS VARCHAR) HAVING count(*) > 1
),
accepted_checks AS (
    SELECT 'staged_snapshots' AS table_name, 'time_period' AS column_name, CAST(time_period AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM staged WHERE time_period IS NOT NULL AND time_period NOT IN ('morning_rush', 'evening_rush', 'off_peak') GROUP BY time_period
    UNION ALL
    SELECT 'station_velocity' AS table_name, 'velocity_status' AS column_name, CAST(velocity_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM velocity WHERE velocity_status IS NOT NULL AND velocity_status NOT IN ('critical_drain', 'moderate_drain', 'slow_drain', 'stable', 'refilling', 'unknown') GROUP BY velocity_status
    UNION ALL
    SELECT 'zoned_stations' AS table_name, 'station_role' AS column_name, CAST(station_role AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM zoned WHERE station_role IS NOT NULL AND station_role NOT IN ('source', 'sink', 'neutral') GROUP BY station_role
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_type' AS column_name, CAST(alert_type AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM keyed WHERE alert_type IS NOT NULL AND alert_type NOT IN ('BIKE_SHORTAGE', 'DOCK_OVERFLOW', 'CRITICAL_DRAIN', 'IMMINENT_EMPTY') GROUP BY alert_type
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_severity' AS column_name, CAST(alert_severity AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM keyed WHERE alert_severity IS NOT NULL AND alert_severity NOT IN ('critical', 'high', 'medium') GROUP BY alert_severity
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, 'alert_label' AS column_name, CAST(alert_label AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM keyed WHERE alert_label IS NOT NULL AND alert_label NOT IN ('Bike shortage', 'Dock overflow', 'Critical drain', 'Imminent empty') GROUP BY alert_label
    UNION ALL
    SELECT 'zone_health' AS table_name, 'cluster_flow_direction' AS column_name, CAST(cluster_flow_direction AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM zone_health_rows WHERE cluster_flow_direction IS NOT NULL AND cluster_flow_direction NOT IN ('strong_outflow', 'mild_outflow', 'balanced', 'mild_inflow', 'strong_inflow', 'unknown') GROUP BY cluster_flow_direction
    UNION ALL
    SELECT 'ingestion_audit' AS table_name, 'audit_status' AS column_name, CAST(audit_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM audit WHERE audit_status IS NOT NULL AND audit_status NOT IN ('healthy', 'system_closed', 'gap', 'low_coverage', 'in_progress') GROUP BY audit_status
    UNION ALL
    SELECT 'latest_station_state' AS table_name, 'station_status' AS column_name, CAST(station_status AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM latest_state_rows WHERE station_status IS NOT NULL AND station_status NOT IN ('Empty', 'Critical (<10% bikes)', 'Full (<10% docks)', 'Normal') GROUP BY station_status
),
assertions AS (
    SELECT 'check_velocity_sign' AS test_name, CAST(count(*) AS BIGINT) AS failing_rows FROM velocity
    WHERE prior_bikes_available IS NOT NULL AND depletion_velocity_per_min IS NOT NULL
      AND minutes_since_prior_snapshot BETWEEN 1 AND 30
      AND ((depletion_velocity_per_min < -0.001 AND num_bikes_available > prior_bikes_available)
           OR (depletion_velocity_per_min > 0.001 AND num_bikes_available < prior_bikes_available))
    UNION ALL
    SELECT 'check_orphan_alerts', CAST(count(*) AS BIGINT) FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM velocity v WHERE v.station_id = k.station_id AND v.ingested_at_utc = k.ingested_at_utc)
    UNION ALL
    SELECT 'check_empty_priority', CAST(count(*) AS BIGINT) FROM keyed
    WHERE ((alert_type = 'BIKE_SHORTAGE' AND num_bikes_available = 0)
           OR (alert_type = 'DOCK_OVERFLOW' AND num_docks_available = 0)) AND dispatch_priority_score < 1
    UNION ALL
    SELECT 'check_duplicate_empty_alerts', CAST(count(*) AS BIGINT) FROM keyed
    WHERE alert_type IN ('CRITICAL_DRAIN', 'IMMINENT_EMPTY') AND num_bikes_available = 0
),
all_tests AS (
    SELECT 'not_null:' || table_name || '.' || column_name AS test_name, failing_rows FROM not_null_checks
    UNION ALL
    SELECT 'range:' || table_name || '.' || column_name, failing_rows FROM range_checks
    UNION ALL
    SELECT d.test_name, CAST(count(u.table_name) AS BIGINT)
    FROM (SELECT 'unique:system_kpis.ingested_at_utc' AS test_name UNION ALL SELECT 'unique:latest_station_state.station_id' AS test_name) d
    LEFT JOIN unique_checks u ON d.test_name = 'unique:' || u.table_name || '.' || u.column_name
    GROUP BY d.test_name
    UNION ALL
    SELECT d.test_name, CAST(count(a.table_name) AS BIGINT)
    FROM (SELECT 'accepted_values:staged_snapshots.time_period' AS test_name UNION ALL SELECT 'accepted_values:station_velocity.velocity_status' AS test_name UNION ALL SELECT 'accepted_values:zoned_stations.station_role' AS test_name UNION ALL SELECT 'accepted_values:rebalancing_alerts.alert_type' AS test_name UNION ALL SELECT 'accepted_values:rebalancing_alerts.alert_severity' AS test_name UNION ALL SELECT 'accepted_values:rebalancing_alerts.alert_label' AS test_name UNION ALL SELECT 'accepted_values:zone_health.cluster_flow_direction' AS test_name UNION ALL SELECT 'accepted_values:ingestion_audit.audit_status' AS test_name UNION ALL SELECT 'accepted_values:latest_station_state.station_status' AS test_name) d
    LEFT JOIN accepted_checks a ON d.test_name = 'accepted_values:' || a.table_name || '.' || a.column_name
    GROUP BY d.test_name
    UNION ALL
    SELECT * FROM assertions
)
