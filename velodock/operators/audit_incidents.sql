-- as_of: incidents
WITH ${zoned_rows}, ${hourly_audit}
SELECT * FROM audit
WHERE audit_date = CAST(TIMESTAMPTZ '${as_of}' AT TIME ZONE 'America/Mexico_City' AS DATE)
  AND audit_status IN ('gap', 'low_coverage')
