WITH ${landed_feeds}
SELECT * FROM info_rows
