WITH flagged AS (
    SELECT s.*, list_sort(list_distinct(list_filter([
        CASE WHEN coalesce(station_id IS NULL, false) THEN 'station_id' END,
        CASE WHEN coalesce(short_name IS NULL, false) THEN 'short_name' END,
        CASE WHEN coalesce(name IS NULL, false) THEN 'name' END,
        CASE WHEN coalesce(lat IS NULL, false) THEN 'lat' END,
        CASE WHEN coalesce(lon IS NULL, false) THEN 'lon' END,
        CASE WHEN coalesce(capacity IS NULL, false) THEN 'capacity' END,
        CASE WHEN coalesce(num_bikes_available IS NULL, false) THEN 'num_bikes_available' END,
        CASE WHEN coalesce(num_bikes_disabled IS NULL, false) THEN 'num_bikes_disabled' END,
        CASE WHEN coalesce(num_docks_available IS NULL, false) THEN 'num_docks_available' END,
        CASE WHEN coalesce(num_docks_disabled IS NULL, false) THEN 'num_docks_disabled' END,
        CASE WHEN coalesce(total_operational_capacity IS NULL, false) THEN 'total_operational_capacity' END,
        CASE WHEN coalesce(is_critically_low_bikes IS NULL, false) THEN 'is_critically_low_bikes' END,
        CASE WHEN coalesce(is_critically_low_docks IS NULL, false) THEN 'is_critically_low_docks' END,
        CASE WHEN coalesce(is_installed IS NULL, false) THEN 'is_installed' END,
        CASE WHEN coalesce(is_renting IS NULL, false) THEN 'is_renting' END,
        CASE WHEN coalesce(is_returning IS NULL, false) THEN 'is_returning' END,
        CASE WHEN coalesce(station_last_reported_utc IS NULL, false) THEN 'station_last_reported_utc' END,
        CASE WHEN coalesce(feed_last_updated_utc IS NULL, false) THEN 'feed_last_updated_utc' END,
        CASE WHEN coalesce(ingested_at_utc IS NULL, false) THEN 'ingested_at_utc' END,
        CASE WHEN coalesce(NOT (lat BETWEEN -90 AND 90), false) THEN 'lat' END,
        CASE WHEN coalesce(NOT (lon BETWEEN -180 AND 180), false) THEN 'lon' END,
        CASE WHEN coalesce(capacity < 0, false) THEN 'capacity' END,
        CASE WHEN coalesce(num_bikes_available < 0, false) THEN 'num_bikes_available' END,
        CASE WHEN coalesce(num_bikes_disabled < 0, false) THEN 'num_bikes_disabled' END,
        CASE WHEN coalesce(num_docks_available < 0, false) THEN 'num_docks_available' END,
        CASE WHEN coalesce(num_docks_disabled < 0, false) THEN 'num_docks_disabled' END,
        CASE WHEN coalesce(total_operational_capacity < 0, false) THEN 'total_operational_capacity' END,
        CASE WHEN coalesce(availability_pct IS NOT NULL AND NOT (availability_pct BETWEEN 0 AND 1), false) THEN 'availability_pct' END,
        CASE WHEN coalesce(dock_pct IS NOT NULL AND NOT (dock_pct BETWEEN 0 AND 1), false) THEN 'dock_pct' END
    ], lambda x: x IS NOT NULL))) AS failed_columns
    FROM station_snapshots s
)
SELECT * FROM flagged WHERE len(failed_columns) > 0
