WITH ${zoned_rows}, ${alert_rules}, ${zone_measures}, ${zone_health_rows}, ${hourly_audit}, ${poll_totals}, ${kpi_rows}, ${latest_state_rows},
counts AS (
    SELECT 'staged_snapshots' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM staged
    UNION ALL
    SELECT 'station_velocity' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM velocity
    UNION ALL
    SELECT 'zoned_stations' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM zoned
    UNION ALL
    SELECT 'rebalancing_alerts' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM keyed
    UNION ALL
    SELECT 'zone_health' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM zone_health_rows
    UNION ALL
    SELECT 'ingestion_audit' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM audit
    UNION ALL
    SELECT 'system_kpis' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM kpi_rows
    UNION ALL
    SELECT 'latest_station_state' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM latest_state_rows
)
SELECT * FROM counts
