WITH ${zoned_rows}, ${poll_totals}
SELECT * FROM kpi
