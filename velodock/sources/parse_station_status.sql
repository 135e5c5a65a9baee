WITH ${landed_feeds}
SELECT * FROM status_rows
