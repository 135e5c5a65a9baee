WITH ${zoned_rows}, ${poll_totals}
SELECT ingested_at_utc, ingested_at_utc = (SELECT max(ingested_at_utc) FROM kpi) AS is_latest_snapshot FROM kpi
