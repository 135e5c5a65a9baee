WITH ${zoned_rows}, ${alert_rules}
SELECT * FROM rules WHERE alert_type = 'BIKE_SHORTAGE'
