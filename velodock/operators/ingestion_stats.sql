WITH flagged AS (
    SELECT ingested_at_utc, is_critically_low_bikes, is_critically_low_docks,
           (station_id IS NOT NULL AND short_name IS NOT NULL AND name IS NOT NULL
            AND lat IS NOT NULL AND lon IS NOT NULL AND capacity IS NOT NULL
            AND num_bikes_available IS NOT NULL AND num_bikes_disabled IS NOT NULL
            AND num_docks_available IS NOT NULL AND num_docks_disabled IS NOT NULL
            AND total_operational_capacity IS NOT NULL
            AND is_critically_low_bikes IS NOT NULL AND is_critically_low_docks IS NOT NULL
            AND is_installed IS NOT NULL AND is_renting IS NOT NULL AND is_returning IS NOT NULL
            AND station_last_reported_utc IS NOT NULL AND feed_last_updated_utc IS NOT NULL
            AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
            AND capacity >= 0 AND num_bikes_available >= 0 AND num_bikes_disabled >= 0
            AND num_docks_available >= 0 AND num_docks_disabled >= 0 AND total_operational_capacity >= 0
            AND (availability_pct IS NULL OR availability_pct BETWEEN 0 AND 1)
            AND (dock_pct IS NULL OR dock_pct BETWEEN 0 AND 1)) AS ok
    FROM station_snapshots
)
SELECT ingested_at_utc,
       CAST(count(*) AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
       CAST(count(*) - count(*) FILTER (WHERE ok) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS written,
       CAST(count(*) FILTER (WHERE ok AND is_critically_low_bikes) AS BIGINT) AS critical_bikes,
       CAST(count(*) FILTER (WHERE ok AND is_critically_low_docks) AS BIGINT) AS critical_docks
FROM flagged
GROUP BY ingested_at_utc
