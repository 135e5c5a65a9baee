SELECT object_key, system_id, ingested_at_utc,
       json_extract_string(f, '$.name') AS name, json_extract_string(f, '$.url') AS url
FROM (
    SELECT object_key, system_id, ingested_at_utc,
           unnest(TRY_CAST(json_extract(payload, '$.data.en.feeds') AS JSON[])) AS f
    FROM feed_payloads
    WHERE feed = 'gbfs' AND json_valid(payload)
)
