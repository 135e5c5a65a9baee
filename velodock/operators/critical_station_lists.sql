WITH ${valid_rows}
SELECT ingested_at_utc,
       list_sort(coalesce(list(station_id) FILTER (WHERE is_critically_low_bikes), [])) AS low_bike_ids,
       list_sort(coalesce(list(station_id) FILTER (WHERE is_critically_low_docks), [])) AS low_dock_ids
FROM valid
WHERE is_critically_low_bikes OR is_critically_low_docks
GROUP BY ingested_at_utc
