WITH ${zoned_rows}, ${hourly_audit}, ${poll_totals}, ${kpi_rows}
SELECT * FROM kpi_rows
