SELECT max(ingested_at_utc) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '${as_of}') - epoch_us(max(ingested_at_utc))) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN epoch(TIMESTAMPTZ '${as_of}') - epoch(max(ingested_at_utc)) > 3600 THEN 'error'
            WHEN epoch(TIMESTAMPTZ '${as_of}') - epoch(max(ingested_at_utc)) > 1800 THEN 'warn'
            ELSE 'pass' END AS status
FROM station_snapshots
