WITH ${landed_feeds}
SELECT * FROM absent
