WITH ${zoned_rows}, ${poll_totals}
SELECT p.ingested_at_utc,
       q.system_availability_pct AS system_availability_pct_24h_ago,
       q.empty_stations AS empty_stations_24h_ago,
       q.full_stations AS full_stations_24h_ago,
       q.stations_to_rebalance AS stations_to_rebalance_24h_ago,
       ${r4(p.system_availability_pct - q.system_availability_pct)} AS system_availability_delta_24h,
       p.empty_stations - q.empty_stations AS empty_stations_delta_24h,
       p.full_stations - q.full_stations AS full_stations_delta_24h,
       p.stations_to_rebalance - q.stations_to_rebalance AS stations_to_rebalance_delta_24h
FROM kpi p
LEFT JOIN matched m ON m.p_ts = p.ingested_at_utc
LEFT JOIN kpi q ON epoch_us(q.ingested_at_utc) = m.q_us
