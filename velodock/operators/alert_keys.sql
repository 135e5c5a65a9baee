WITH ${zoned_rows}, ${alert_rules}
SELECT * FROM keyed
