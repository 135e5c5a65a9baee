WITH ${zoned_rows}, ${alert_rules}, ${zone_measures}, ${zone_health_rows}, ${hourly_audit}, ${poll_totals}, ${kpi_rows}, ${latest_state_rows}, ${mart_checks}
SELECT test_name, failing_rows, CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM all_tests
