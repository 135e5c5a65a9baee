totals AS (
    SELECT ingested_at_utc, ingested_at_cdmx,
           CAST(count(DISTINCT station_id) AS BIGINT) AS stations_reporting,
           CAST(sum(num_bikes_available) AS BIGINT) AS total_bikes_available,
           CAST(sum(num_docks_available) AS BIGINT) AS total_docks_available,
           CAST(sum(total_operational_capacity) AS BIGINT) AS total_operational_capacity,
           CAST(count(*) FILTER (WHERE num_bikes_available = 0) AS BIGINT) AS empty_stations,
           CAST(count(*) FILTER (WHERE num_docks_available = 0) AS BIGINT) AS full_stations,
           CAST(count(*) FILTER (WHERE is_critically_low_bikes OR is_critically_low_docks) AS BIGINT)
               AS stations_to_rebalance
    FROM zoned
    GROUP BY ingested_at_utc, ingested_at_cdmx
),
kpi AS (
    SELECT *,
           ${r4(CASE WHEN total_operational_capacity <> 0 THEN CAST(total_bikes_available AS DOUBLE) / total_operational_capacity END)} AS system_availability_pct
    FROM totals
),
matched AS (
    SELECT p.ingested_at_utc AS p_ts, max(epoch_us(q.ingested_at_utc)) AS q_us
    FROM kpi p JOIN kpi q
      ON epoch_us(q.ingested_at_utc) BETWEEN epoch_us(p.ingested_at_utc) - 87300000000
                                         AND epoch_us(p.ingested_at_utc) - 85500000000
    GROUP BY p.ingested_at_utc
)
