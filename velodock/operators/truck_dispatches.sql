WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc, stations_low_bikes, stations_low_docks,
       CAST(ceil(CAST(stations_low_bikes + stations_low_docks AS DOUBLE) / 3) AS BIGINT) AS recommended_truck_dispatches
FROM zone_vals
