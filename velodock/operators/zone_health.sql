WITH ${zoned_rows}, ${zone_measures}, ${zone_health_rows}
SELECT * FROM zone_health_rows
