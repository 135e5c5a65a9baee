docs AS (
    SELECT object_key, system_id, feed, ingested_at_utc, landed_at_utc,
           CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.data.stations') AS JSON[]) END
               AS stations,
           CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.last_updated') AS BIGINT) END
               AS last_updated
    FROM feed_payloads
    WHERE feed IN ('station_status', 'station_information')
),
present AS (
    SELECT object_key, feed,
           list_distinct(flatten(list_transform(coalesce(stations, []), lambda x: coalesce(json_keys(x), [])))) AS keys
    FROM docs
),
required AS (
    SELECT 'station_status' AS feed,
           unnest(['station_id', 'num_bikes_available', 'num_bikes_disabled', 'num_docks_available',
                   'num_docks_disabled', 'is_installed', 'is_renting', 'is_returning', 'last_reported']) AS field
    UNION ALL
    SELECT 'station_information', unnest(['station_id', 'name', 'short_name', 'lat', 'lon', 'capacity'])
),
absent AS (
    SELECT p.object_key, p.feed, r.field
    FROM present p JOIN required r ON r.feed = p.feed
    WHERE NOT list_contains(p.keys, r.field)
),
accepted AS (
    SELECT d.* FROM docs d WHERE NOT EXISTS (SELECT 1 FROM absent a WHERE a.object_key = d.object_key)
),
status_entries AS (
    SELECT object_key, system_id, ingested_at_utc, last_updated, unnest(stations) AS s
    FROM docs WHERE feed = 'station_status'
),
status_rows AS (
    SELECT object_key, system_id, ingested_at_utc, last_updated,
           json_extract_string(s, '$.station_id') AS station_id,
           TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
           TRY_CAST(json_extract_string(s, '$.num_bikes_disabled') AS BIGINT) AS num_bikes_disabled,
           TRY_CAST(json_extract_string(s, '$.num_docks_available') AS BIGINT) AS num_docks_available,
           TRY_CAST(json_extract_string(s, '$.num_docks_disabled') AS BIGINT) AS num_docks_disabled,
           json_extract_string(s, '$.is_installed') AS is_installed,
           json_extract_string(s, '$.is_renting') AS is_renting,
           json_extract_string(s, '$.is_returning') AS is_returning,
           TRY_CAST(json_extract_string(s, '$.last_reported') AS BIGINT) AS last_reported
    FROM status_entries
),
info_entries AS (
    SELECT object_key, system_id, ingested_at_utc, unnest(stations) AS s
    FROM docs WHERE feed = 'station_information'
),
info_rows AS (
    SELECT object_key, system_id, ingested_at_utc,
           json_extract_string(s, '$.station_id') AS station_id,
           json_extract_string(s, '$.name') AS name,
           json_extract_string(s, '$.short_name') AS short_name,
           TRY_CAST(json_extract_string(s, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(s, '$.lon') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(s, '$.capacity') AS BIGINT) AS capacity
    FROM info_entries
),
in_force AS (
    SELECT object_key, system_id, ingested_at_utc, info_object_key, info_ingested_at_utc
    FROM (
        SELECT s.object_key, s.system_id, s.ingested_at_utc,
               i.object_key AS info_object_key, i.ingested_at_utc AS info_ingested_at_utc,
               row_number() OVER (PARTITION BY s.object_key
                                  ORDER BY i.ingested_at_utc DESC NULLS LAST, i.landed_at_utc DESC NULLS LAST,
                                           i.object_key DESC NULLS LAST) AS pick
        FROM feed_payloads s
        LEFT JOIN (SELECT * FROM accepted WHERE feed = 'station_information') i
               ON i.system_id = s.system_id AND i.ingested_at_utc <= s.ingested_at_utc
        WHERE s.feed = 'station_status'
    ) WHERE pick = 1
),
enriched AS (
    SELECT r.station_id, i.short_name, i.name, i.lat, i.lon, i.capacity,
           r.num_bikes_available, r.num_bikes_disabled, r.num_docks_available, r.num_docks_disabled,
           r.num_bikes_available + r.num_docks_available AS total_operational_capacity,
           CASE WHEN r.num_bikes_available + r.num_docks_available <> 0
                THEN round_even(CAST(r.num_bikes_available AS DOUBLE) / (r.num_bikes_available + r.num_docks_available) * 10000.0, 0) / 10000.0 + 0.0
           END AS availability_pct,
           CASE WHEN r.num_bikes_available + r.num_docks_available <> 0
                THEN round_even(CAST(r.num_docks_available AS DOUBLE) / (r.num_bikes_available + r.num_docks_available) * 10000.0, 0) / 10000.0 + 0.0
           END AS dock_pct,
           CASE WHEN r.is_installed IN ('1', 'true') THEN true WHEN r.is_installed IN ('0', 'false') THEN false END AS is_installed,
           CASE WHEN r.is_renting IN ('1', 'true') THEN true WHEN r.is_renting IN ('0', 'false') THEN false END AS is_renting,
           CASE WHEN r.is_returning IN ('1', 'true') THEN true WHEN r.is_returning IN ('0', 'false') THEN false END AS is_returning,
           to_timestamp(r.last_reported) AS station_last_reported_utc,
           to_timestamp(r.last_updated) AS feed_last_updated_utc,
           r.ingested_at_utc,
           r.object_key, r.system_id
    FROM status_rows r
    JOIN accepted a ON a.object_key = r.object_key
    LEFT JOIN in_force f ON f.object_key = r.object_key
    LEFT JOIN info_rows i ON i.object_key = f.info_object_key AND i.station_id = r.station_id
),
snapshot_rows AS (
    SELECT station_id, short_name, name, lat, lon, capacity, num_bikes_available, num_bikes_disabled,
           num_docks_available, num_docks_disabled, total_operational_capacity, availability_pct, dock_pct,
           coalesce(availability_pct < 0.10, false) AS is_critically_low_bikes,
           coalesce(dock_pct < 0.10, false) AS is_critically_low_docks,
           is_installed, is_renting, is_returning, station_last_reported_utc, feed_last_updated_utc, ingested_at_utc,
           object_key, system_id
    FROM enriched
)
