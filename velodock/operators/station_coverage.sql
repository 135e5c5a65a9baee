WITH ${zoned_rows}, ${hourly_audit}
SELECT audit_date, audit_hour, stations_observed, expected_stations, ${r4(coverage)} AS coverage_pct FROM covered
