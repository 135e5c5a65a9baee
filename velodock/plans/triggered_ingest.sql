WITH ${landed_feeds}, ${ingest_checked}
SELECT object_key, system_id, ingested_at_utc,
       CAST(count(*) AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
       CAST(count(*) - count(*) FILTER (WHERE ok) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS written,
       CAST(count(*) FILTER (WHERE ok AND is_critically_low_bikes) AS BIGINT) AS critical_bikes,
       CAST(count(*) FILTER (WHERE ok AND is_critically_low_docks) AS BIGINT) AS critical_docks
FROM checked
GROUP BY object_key, system_id, ingested_at_utc
