WITH ${valid_rows},
ranked AS (
    SELECT ingested_at_utc,
           CAST(row_number() OVER (PARTITION BY ingested_at_utc ORDER BY availability_pct ASC, station_id, num_bikes_available,
                                   total_operational_capacity) AS INTEGER) AS rank,
           station_id, short_name, name, num_bikes_available, total_operational_capacity, availability_pct
    FROM valid
    WHERE is_installed AND is_renting AND availability_pct IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
