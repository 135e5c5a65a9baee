WITH ${zoned_rows}, ${hourly_audit}
SELECT * FROM uptime
