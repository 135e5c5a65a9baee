WITH fetches AS (
    SELECT fetched_at_utc, row_number() OVER (ORDER BY fetched_at_utc) AS nth, lead(fetched_at_utc) OVER (ORDER BY fetched_at_utc) AS next_fetch
    FROM (SELECT DISTINCT fetched_at_utc FROM station_info_versions WHERE fetched_at_utc IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, fetched_at_utc
                                 ORDER BY name DESC NULLS LAST, short_name DESC NULLS LAST, lat DESC NULLS LAST,
                                          lon DESC NULLS LAST, capacity DESC NULLS LAST) AS place
    FROM station_info_versions JOIN fetches USING (fetched_at_utc)
),
listed AS (
    SELECT *, CASE WHEN lag(nth) OVER w = nth - 1
                        AND lag(name) OVER w IS NOT DISTINCT FROM name AND lag(short_name) OVER w IS NOT DISTINCT FROM short_name
                        AND lag(lat) OVER w IS NOT DISTINCT FROM lat AND lag(lon) OVER w IS NOT DISTINCT FROM lon
                        AND lag(capacity) OVER w IS NOT DISTINCT FROM capacity THEN 0 ELSE 1 END AS starts
    FROM ranked WHERE place = 1 WINDOW w AS (PARTITION BY station_id ORDER BY nth)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY nth) AS version FROM listed)
SELECT station_id, any_value(name) AS name, any_value(short_name) AS short_name, any_value(lat) AS lat, any_value(lon) AS lon,
       any_value(capacity) AS capacity, min(fetched_at_utc) AS valid_from_utc, arg_max_null(next_fetch, nth) AS valid_to_utc
FROM numbered GROUP BY station_id, version
