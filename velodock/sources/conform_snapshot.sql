WITH ${landed_feeds}
SELECT * EXCLUDE (object_key, system_id) FROM snapshot_rows
