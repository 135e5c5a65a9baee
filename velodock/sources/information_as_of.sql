WITH ${landed_feeds}
SELECT * FROM in_force
