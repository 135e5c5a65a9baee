banks AS (
    SELECT DISTINCT station_id, ingested_at_utc, num_bikes_available, num_bikes_disabled, num_docks_available,
           num_docks_disabled, station_last_reported_utc
    FROM staged
),
sums AS (
    SELECT station_id, ingested_at_utc, CAST(sum(num_bikes_available) AS BIGINT) AS bikes,
           CAST(sum(num_docks_available) AS BIGINT) AS docks
    FROM banks GROUP BY ALL
)
