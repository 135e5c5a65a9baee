audit_rows AS (
    SELECT CAST(ingested_at_cdmx AS DATE) AS audit_date,
           CAST(hour(ingested_at_cdmx) AS INTEGER) AS audit_hour,
           ingested_at_utc, station_id, is_renting,
           trunc((epoch_us(ingested_at_utc) - epoch_us(station_last_reported_utc)) / 60000000.0) > 15 AS is_stale,
           (epoch_us(ingested_at_cdmx) % 86400000000 >= 1800000000
            AND epoch_us(ingested_at_cdmx) % 86400000000 < 18000000000) AS in_closed
    FROM local_rows
),
hourly AS (
    SELECT audit_date, audit_hour,
           CAST(count(DISTINCT ingested_at_utc) AS BIGINT) AS actual_polls,
           CAST(4 AS BIGINT) AS expected_polls,
           CAST(count(DISTINCT station_id) AS BIGINT) AS stations_observed,
           CAST(count(DISTINCT station_id) FILTER (WHERE is_renting) AS BIGINT) AS stations_renting,
           ${r4(CAST(count(*) FILTER (WHERE is_stale) AS DOUBLE) / count(*))} AS stale_reading_rate,
           bool_and(in_closed) AS is_system_closed,
           (audit_date = CAST(TIMESTAMPTZ '${as_of}' AT TIME ZONE 'America/Mexico_City' AS DATE)
            AND audit_hour = hour(TIMESTAMPTZ '${as_of}' AT TIME ZONE 'America/Mexico_City')) AS is_in_progress
    FROM audit_rows
    GROUP BY audit_date, audit_hour
),
covered AS (
    SELECT h.*, (SELECT max(stations_observed) FROM hourly) AS expected_stations,
           CAST(h.stations_observed AS DOUBLE) / (SELECT max(stations_observed) FROM hourly) AS coverage
    FROM hourly h
),
audit AS (
    SELECT audit_date, audit_hour,
           make_timestamp(year(audit_date), month(audit_date), day(audit_date), audit_hour, 0, 0) AS audit_hour_start,
           actual_polls, expected_polls, stations_observed, stations_renting, expected_stations,
           ${r4(CAST(actual_polls AS DOUBLE) / expected_polls)} AS poll_completion_rate,
           ${r4(coverage)} AS coverage_pct,
           stale_reading_rate, is_system_closed, is_in_progress,
           (NOT is_in_progress AND actual_polls < 2) AS pipeline_gap_detected,
           coverage < 0.9 AS low_coverage_detected,
           false AS high_staleness_detected,
           CASE WHEN is_in_progress THEN NULL ELSE actual_polls >= 2 AND coverage >= 0.9 END AS hour_is_healthy,
           CASE WHEN is_in_progress THEN 'in_progress' WHEN actual_polls < 2 THEN 'gap'
                WHEN coverage < 0.9 THEN 'low_coverage' WHEN is_system_closed THEN 'system_closed'
                ELSE 'healthy' END AS audit_status,
           TIMESTAMPTZ '${as_of}' AS as_of
    FROM covered
),
uptime AS (
    SELECT ${r4(CASE WHEN count(*) FILTER (WHERE audit_status <> 'in_progress') > 0 THEN CAST(count(*) FILTER (WHERE audit_status IN ('healthy', 'system_closed')) AS DOUBLE) / count(*) FILTER (WHERE audit_status <> 'in_progress') END)} AS pipeline_uptime_24h
    FROM audit
    WHERE audit_hour_start >= (TIMESTAMPTZ '${as_of}' AT TIME ZONE 'America/Mexico_City') - INTERVAL 24 HOUR
)
