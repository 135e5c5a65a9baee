lookback AS (
    SELECT s.*
    FROM station_snapshots s
    WHERE epoch_us(s.ingested_at_utc)
          BETWEEN epoch_us(TIMESTAMPTZ '${as_of}') - ${lookback_us} AND epoch_us(TIMESTAMPTZ '${as_of}')
),
local_rows AS (
    SELECT l.*, (l.ingested_at_utc AT TIME ZONE 'America/Mexico_City') AS ingested_at_cdmx
    FROM lookback l
),
staged AS (
    SELECT station_id, short_name, name, lat, lon, capacity, num_bikes_available, num_bikes_disabled,
           num_docks_available, num_docks_disabled, total_operational_capacity, availability_pct, dock_pct,
           is_critically_low_bikes, is_critically_low_docks, is_installed, is_renting, is_returning,
           station_last_reported_utc, feed_last_updated_utc, ingested_at_utc,
           ingested_at_cdmx,
           CAST(hour(ingested_at_cdmx) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(ingested_at_cdmx) + 1 AS INTEGER) AS day_of_week,
           strftime(ingested_at_cdmx, '%Y-%m-%d') AS snapshot_date,
           CASE WHEN hour(ingested_at_cdmx) BETWEEN 7 AND 9 THEN 'morning_rush'
                WHEN hour(ingested_at_cdmx) BETWEEN 18 AND 20 THEN 'evening_rush'
                ELSE 'off_peak' END AS time_period,
           trunc((epoch_us(ingested_at_utc) - epoch_us(station_last_reported_utc)) / 60000000.0) > 15
               AS is_stale_reading
    FROM local_rows
    WHERE is_installed AND is_renting
      AND NOT (epoch_us(ingested_at_cdmx) % 86400000000 >= 1800000000
               AND epoch_us(ingested_at_cdmx) % 86400000000 < 18000000000)
),
prior AS (
    SELECT s.*,
           lag(num_bikes_available) OVER w AS prior_bikes_available,
           lag(num_docks_available) OVER w AS prior_docks_available,
           lag(ingested_at_utc) OVER w AS prior_ingested_at_utc
    FROM staged s
    WINDOW w AS (PARTITION BY station_id
                 ORDER BY ingested_at_utc, num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST,
                          availability_pct NULLS FIRST, dock_pct NULLS FIRST, total_operational_capacity NULLS FIRST,
                          is_critically_low_bikes NULLS FIRST, is_critically_low_docks NULLS FIRST,
                          is_stale_reading NULLS FIRST, short_name NULLS FIRST, name NULLS FIRST,
                          lat NULLS FIRST, lon NULLS FIRST, capacity NULLS FIRST,
                          num_bikes_disabled NULLS FIRST, num_docks_disabled NULLS FIRST,
                          is_installed NULLS FIRST, is_renting NULLS FIRST, is_returning NULLS FIRST,
                          station_last_reported_utc NULLS FIRST, feed_last_updated_utc NULLS FIRST)
),
prior_gap AS (
    SELECT *,
           CAST(trunc((epoch_us(ingested_at_utc) - epoch_us(prior_ingested_at_utc)) / 60000000.0) AS BIGINT)
               AS minutes_since_prior_snapshot
    FROM prior
),
rates AS (
    SELECT *,
           CASE WHEN prior_bikes_available IS NOT NULL AND minutes_since_prior_snapshot > 0
                     AND minutes_since_prior_snapshot <= 30
                THEN CAST(num_bikes_available - prior_bikes_available AS DOUBLE) / minutes_since_prior_snapshot
           END AS depletion_velocity_per_min,
           CASE WHEN prior_docks_available IS NOT NULL AND minutes_since_prior_snapshot > 0
                     AND minutes_since_prior_snapshot <= 30
                THEN CAST(num_docks_available - prior_docks_available AS DOUBLE) / minutes_since_prior_snapshot
           END AS dock_fill_velocity_per_min
    FROM prior_gap
),
velocity AS (
    SELECT station_id, short_name, name, lat, lon, num_bikes_available, num_docks_available,
           total_operational_capacity, availability_pct, dock_pct, is_critically_low_bikes,
           is_critically_low_docks, ingested_at_utc, ingested_at_cdmx, hour_of_day, day_of_week,
           snapshot_date, time_period, is_stale_reading, prior_bikes_available, prior_ingested_at_utc,
           minutes_since_prior_snapshot, depletion_velocity_per_min, dock_fill_velocity_per_min,
           CASE WHEN depletion_velocity_per_min IS NULL OR depletion_velocity_per_min >= 0 THEN NULL
                WHEN num_bikes_available <= 0 THEN 0.0
                ELSE least(999.0, -CAST(num_bikes_available AS DOUBLE) / depletion_velocity_per_min)
           END AS est_minutes_to_empty,
           CASE WHEN depletion_velocity_per_min IS NULL THEN 'unknown'
                WHEN depletion_velocity_per_min <= -0.5 THEN 'critical_drain'
                WHEN depletion_velocity_per_min <= -0.2 THEN 'moderate_drain'
                WHEN depletion_velocity_per_min <= -0.05 THEN 'slow_drain'
                WHEN depletion_velocity_per_min < 0.05 THEN 'stable'
                ELSE 'refilling' END AS velocity_status
    FROM rates
),
zoned AS (
    SELECT *,
           CASE WHEN lat BETWEEN 19.400 AND 19.430 AND lon BETWEEN -99.190 AND -99.155 THEN 'Roma / Condesa'
                WHEN lat BETWEEN 19.420 AND 19.445 AND lon BETWEEN -99.220 AND -99.160 THEN 'Reforma / Polanco'
                WHEN lat BETWEEN 19.425 AND 19.445 AND lon BETWEEN -99.145 AND -99.120 THEN 'Centro Histórico'
                WHEN lat BETWEEN 19.390 AND 19.420 AND lon BETWEEN -99.170 AND -99.140 THEN 'Doctores / Narvarte'
                WHEN lat BETWEEN 19.440 AND 19.465 AND lon BETWEEN -99.145 AND -99.120 THEN 'Tlatelolco / Tepito'
                ELSE 'Otra Zona' END AS neighborhood_cluster,
           CASE WHEN depletion_velocity_per_min <= -0.1 THEN 'source'
                WHEN depletion_velocity_per_min >= 0.1 THEN 'sink'
                ELSE 'neutral' END AS station_role
    FROM velocity
),
latest AS (
    SELECT z.* FROM zoned z WHERE z.ingested_at_utc = (SELECT max(ingested_at_utc) FROM staged)
)
