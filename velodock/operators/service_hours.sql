SELECT * FROM station_snapshots
WHERE NOT (epoch_us(ingested_at_utc AT TIME ZONE 'America/Mexico_City') % 86400000000 >= 1800000000
           AND epoch_us(ingested_at_utc AT TIME ZONE 'America/Mexico_City') % 86400000000 < 18000000000)
