WITH ${zoned_rows}, ${zone_measures}
SELECT neighborhood_cluster, ingested_at_utc, ingested_at_cdmx, snapshot_date, time_period, hour_of_day,
       total_stations, stations_low_bikes, stations_low_docks, source_stations, sink_stations, neutral_stations,
       critical_drain_stations, moderate_drain_stations
FROM zone_vals
