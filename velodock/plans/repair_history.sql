WITH per_fetch AS (
    SELECT station_id, fetched_at_utc AS fetched, max(short_name) AS short_name, max(name) AS name, max(lat) AS lat, max(lon) AS lon,
           max(capacity) AS capacity
    FROM station_info_versions WHERE fetched_at_utc IS NOT NULL GROUP BY ALL
),
polls AS (
    SELECT DISTINCT station_id, ingested_at_utc FROM station_snapshots
    WHERE short_name IS NULL OR name IS NULL OR lat IS NULL OR lon IS NULL OR capacity IS NULL
),
known AS (
    SELECT p.station_id, p.ingested_at_utc,
           coalesce(arg_max(f.short_name, fetched) FILTER (fetched <= ingested_at_utc), arg_min(f.short_name, fetched)) AS short_name,
           coalesce(arg_max(f.name, fetched) FILTER (fetched <= ingested_at_utc), arg_min(f.name, fetched)) AS name,
           coalesce(arg_max(f.lat, fetched) FILTER (fetched <= ingested_at_utc), arg_min(f.lat, fetched)) AS lat,
           coalesce(arg_max(f.lon, fetched) FILTER (fetched <= ingested_at_utc), arg_min(f.lon, fetched)) AS lon,
           coalesce(arg_max(f.capacity, fetched) FILTER (fetched <= ingested_at_utc), arg_min(f.capacity, fetched)) AS capacity
    FROM polls p JOIN per_fetch f USING (station_id) GROUP BY ALL
),
snapshot_rows AS (
    SELECT DISTINCT s.* REPLACE (
        coalesce(s.short_name, k.short_name) AS short_name, coalesce(s.name, k.name) AS name, coalesce(s.lat, k.lat) AS lat,
        coalesce(s.lon, k.lon) AS lon, coalesce(s.capacity, k.capacity) AS capacity)
    FROM station_snapshots s LEFT JOIN known k ON s.station_id = k.station_id AND s.ingested_at_utc = k.ingested_at_utc
),
${ingest_checked}
SELECT * FROM checked WHERE ok
