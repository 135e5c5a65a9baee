WITH ${zoned_rows}, ${hourly_audit}
SELECT audit_date, audit_hour, actual_polls, expected_polls, stations_observed, stations_renting, stale_reading_rate, is_system_closed, is_in_progress FROM hourly
