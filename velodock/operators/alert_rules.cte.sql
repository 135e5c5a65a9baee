rules AS (
    SELECT station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
           total_operational_capacity, availability_pct, dock_pct, ingested_at_utc, ingested_at_cdmx,
           hour_of_day, snapshot_date, time_period, depletion_velocity_per_min, dock_fill_velocity_per_min,
           est_minutes_to_empty, velocity_status, neighborhood_cluster, station_role,
           'BIKE_SHORTAGE' AS alert_type,
           'Station has fewer than 10% bikes available' AS alert_description,
           CASE WHEN availability_pct = 0 THEN 'critical' WHEN availability_pct < 0.05 THEN 'high'
                ELSE 'medium' END AS alert_severity,
           CASE WHEN num_bikes_available = 0 THEN 1.0
                ELSE ${r4(coalesce(1 - availability_pct, 1.0) * (0.5 + 0.5 * coalesce(least(greatest(depletion_velocity_per_min / -0.5, 0.0), 1.0), 0.0)))}
           END AS dispatch_priority_score
    FROM latest WHERE is_critically_low_bikes
    UNION ALL
    SELECT station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
           total_operational_capacity, availability_pct, dock_pct, ingested_at_utc, ingested_at_cdmx,
           hour_of_day, snapshot_date, time_period, depletion_velocity_per_min, dock_fill_velocity_per_min,
           est_minutes_to_empty, velocity_status, neighborhood_cluster, station_role,
           'DOCK_OVERFLOW', 'Station has fewer than 10% docks available',
           CASE WHEN dock_pct = 0 THEN 'critical' WHEN dock_pct < 0.05 THEN 'high' ELSE 'medium' END,
           CASE WHEN num_docks_available = 0 THEN 1.0
                ELSE ${r4(coalesce(1 - dock_pct, 1.0) * (0.5 + 0.5 * coalesce(least(greatest(dock_fill_velocity_per_min / -0.5, 0.0), 1.0), 0.0)))}
           END
    FROM latest WHERE is_critically_low_docks
    UNION ALL
    SELECT station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
           total_operational_capacity, availability_pct, dock_pct, ingested_at_utc, ingested_at_cdmx,
           hour_of_day, snapshot_date, time_period, depletion_velocity_per_min, dock_fill_velocity_per_min,
           est_minutes_to_empty, velocity_status, neighborhood_cluster, station_role,
           'CRITICAL_DRAIN', 'Station is losing bikes faster than 0.5 bikes/minute',
           CASE WHEN depletion_velocity_per_min <= -1 THEN 'critical'
                WHEN depletion_velocity_per_min <= -0.7 THEN 'high' ELSE 'medium' END,
           ${r4(least(1.0, abs(depletion_velocity_per_min)) * coalesce(1 - availability_pct, 0.5))}
    FROM latest WHERE depletion_velocity_per_min <= -0.5 AND num_bikes_available > 0
    UNION ALL
    SELECT station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
           total_operational_capacity, availability_pct, dock_pct, ingested_at_utc, ingested_at_cdmx,
           hour_of_day, snapshot_date, time_period, depletion_velocity_per_min, dock_fill_velocity_per_min,
           est_minutes_to_empty, velocity_status, neighborhood_cluster, station_role,
           'IMMINENT_EMPTY', 'Station will run out of bikes within 15 minutes at current rate',
           CASE WHEN est_minutes_to_empty <= 5 THEN 'critical'
                WHEN est_minutes_to_empty <= 10 THEN 'high' ELSE 'medium' END,
           ${r4((15.0 - est_minutes_to_empty) / 15.0)}
    FROM latest WHERE est_minutes_to_empty <= 15 AND num_bikes_available > 0
),
keyed AS (
    SELECT CAST(('0x' || substr(md5(station_id || '|' || CAST(epoch_us(ingested_at_utc) AS VARCHAR) || '|' || alert_type), 1, 15)) AS BIGINT) AS alert_id,
           CASE alert_type WHEN 'BIKE_SHORTAGE' THEN 'Bike shortage' WHEN 'DOCK_OVERFLOW' THEN 'Dock overflow'
                WHEN 'CRITICAL_DRAIN' THEN 'Critical drain' WHEN 'IMMINENT_EMPTY' THEN 'Imminent empty' END AS alert_label,
           *
    FROM rules
)
