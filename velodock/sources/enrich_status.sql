WITH ${landed_feeds},
newest AS (
    SELECT DISTINCT v.station_id, v.name, v.short_name, v.lat, v.lon, v.capacity
    FROM station_info_versions v
    WHERE v.fetched_at_utc = (SELECT max(w.fetched_at_utc) FROM station_info_versions w WHERE w.station_id = v.station_id)
)
SELECT r.object_key, r.system_id, r.ingested_at_utc, r.station_id, r.num_bikes_available, r.num_docks_available,
       n.name, n.short_name, n.lat, n.lon, n.capacity
FROM status_rows r
JOIN accepted a ON a.object_key = r.object_key
LEFT JOIN newest n ON n.station_id = r.station_id
