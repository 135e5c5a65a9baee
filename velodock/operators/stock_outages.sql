-- history: whole
WITH ${zoned_rows}, ${station_readings},
states AS (
    SELECT station_id, ingested_at_utc AS polled, 'empty' AS outage_type, coalesce(bikes <= 0, false) AS out FROM sums
    UNION ALL
    SELECT station_id, ingested_at_utc, 'full', coalesce(docks <= 0, false) FROM sums
),
near AS (
    SELECT *, lag(out) OVER w AS out_before, lead(polled) OVER w AS after,
           trunc((epoch_us(polled) - epoch_us(lag(polled) OVER w)) / 60000000.0) <= 30 AS joined
    FROM states WINDOW w AS (PARTITION BY station_id, outage_type ORDER BY polled)
),
numbered AS (
    SELECT *, sum(CASE WHEN out AND out_before AND joined THEN 0 ELSE 1 END)
              OVER (PARTITION BY station_id, outage_type ORDER BY polled) AS spell
    FROM near
),
spells AS (
    SELECT station_id, outage_type, min(polled) AS started_at_utc, max(polled) AS last_seen_at_utc, max(after) AS next_at,
           count(*) AS polls
    FROM numbered WHERE out GROUP BY station_id, outage_type, spell
),
ended AS (
    SELECT *, CASE WHEN trunc((epoch_us(next_at) - epoch_us(last_seen_at_utc)) / 60000000.0) <= 30 THEN next_at END AS ended_at_utc
    FROM spells
)
SELECT station_id, outage_type, started_at_utc, last_seen_at_utc, ended_at_utc, polls,
       CAST(trunc((epoch_us(coalesce(ended_at_utc, last_seen_at_utc)) - epoch_us(started_at_utc)) / 60000000.0) AS BIGINT)
           AS duration_minutes
FROM ended
