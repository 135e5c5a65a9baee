-- history: whole
WITH ${zoned_rows},
${station_readings},
readings AS (
    SELECT *, epoch_us(ingested_at_utc) AS us,
           CASE WHEN bikes + docks <> 0 THEN round_even(CAST(bikes AS DOUBLE) / (bikes + docks) * 10000.0, 0) / 10000.0 END AS pct,
           CASE WHEN bikes + docks <> 0 THEN round_even(CAST(docks AS DOUBLE) / (bikes + docks) * 10000.0, 0) / 10000.0 END AS dock_pct
    FROM sums
),
flow AS (
    SELECT *, bikes - lag(bikes) OVER w AS gained, trunc((us - lag(us) OVER w) / 60000000.0) AS minutes,
           coalesce(list({'t': ingested_at_utc, 'b': bikes, 'd': docks, 'bp': coalesce(pct, 0) >= 0.10, 'dp': coalesce(dock_pct, 0) >= 0.10}) OVER n, []) AS later
    FROM readings
    WINDOW w AS (PARTITION BY station_id ORDER BY us),
           n AS (PARTITION BY station_id ORDER BY us RANGE BETWEEN 1 FOLLOWING AND 3600000000 FOLLOWING)
),
rate AS (
    SELECT *, CASE WHEN minutes > 0 AND minutes <= 30 THEN CAST(gained AS DOUBLE) / minutes END AS v FROM flow
),
due AS (
    SELECT *, CASE WHEN v < 0 THEN CASE WHEN bikes <= 0 THEN 0.0 ELSE least(999.0, -CAST(bikes AS DOUBLE) / v) END END AS est FROM rate
),
raised AS (
    SELECT *, 'BIKE_SHORTAGE' AS alert_type, CASE WHEN pct = 0 THEN 'critical' WHEN pct < 0.05 THEN 'high' ELSE 'medium' END AS alert_severity
    FROM due WHERE pct < 0.10
    UNION ALL
    SELECT *, 'DOCK_OVERFLOW', CASE WHEN dock_pct = 0 THEN 'critical' WHEN dock_pct < 0.05 THEN 'high' ELSE 'medium' END
    FROM due WHERE dock_pct < 0.10
    UNION ALL
    SELECT *, 'CRITICAL_DRAIN', CASE WHEN v <= -1 THEN 'critical' WHEN v <= -0.7 THEN 'high' ELSE 'medium' END
    FROM due WHERE v <= -0.5 AND bikes > 0
    UNION ALL
    SELECT *, 'IMMINENT_EMPTY', CASE WHEN est <= 5 THEN 'critical' WHEN est <= 10 THEN 'high' ELSE 'medium' END
    FROM due WHERE est <= 15 AND bikes > 0
)
SELECT station_id, ingested_at_utc, alert_type, alert_severity, bikes AS num_bikes_available, docks AS num_docks_available,
       list_transform(later, lambda x: x.t) AS next_polls_utc, list_transform(later, lambda x: x.b) AS next_bikes,
       list_transform(later, lambda x: x.d) AS next_docks,
       CASE WHEN len(later) = 0 THEN NULL
            WHEN alert_type = 'BIKE_SHORTAGE' THEN list_bool_or(list_transform(later, lambda x: x.bp))
            WHEN alert_type = 'DOCK_OVERFLOW' THEN list_bool_or(list_transform(later, lambda x: x.dp))
            ELSE list_bool_and(list_transform(later, lambda x: x.bp)) END AS cleared
FROM raised
