latest_state_rows AS (
SELECT *,
       CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) AS lat_lon,
       CASE WHEN availability_pct = 0 THEN '🔴 Vacía' WHEN availability_pct < 0.10 THEN '🟠 Crítica'
            WHEN dock_pct < 0.10 THEN '🟡 Sin espacio' ELSE '🟢 Normal' END AS estado_estacion,
       CAST(CASE WHEN availability_pct = 0 THEN 1 WHEN availability_pct < 0.10 THEN 2
            WHEN dock_pct < 0.10 THEN 3 ELSE 4 END AS INTEGER) AS alert_rank,
       CASE WHEN availability_pct = 0 THEN 'Empty' WHEN availability_pct < 0.10 THEN 'Critical (<10% bikes)'
            WHEN dock_pct < 0.10 THEN 'Full (<10% docks)' ELSE 'Normal' END AS station_status
FROM latest
)
