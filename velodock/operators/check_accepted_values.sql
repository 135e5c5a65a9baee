WITH ${zoned_rows}, ${alert_rules}, ${zone_measures}, ${zone_health_rows}, ${hourly_audit}, ${poll_totals}, ${kpi_rows}, ${latest_state_rows}, ${mart_checks}
SELECT * FROM accepted_checks
