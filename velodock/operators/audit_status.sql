WITH ${zoned_rows}, ${hourly_audit}
SELECT * EXCLUDE (as_of) FROM audit
