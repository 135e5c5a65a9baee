SELECT station_id, ingested_at_utc, lat, lon,
       CASE WHEN lat BETWEEN 19.400 AND 19.430 AND lon BETWEEN -99.190 AND -99.155 THEN 'Roma / Condesa'
            WHEN lat BETWEEN 19.420 AND 19.445 AND lon BETWEEN -99.220 AND -99.160 THEN 'Reforma / Polanco'
            WHEN lat BETWEEN 19.425 AND 19.445 AND lon BETWEEN -99.145 AND -99.120 THEN 'Centro Histórico'
            WHEN lat BETWEEN 19.390 AND 19.420 AND lon BETWEEN -99.170 AND -99.140 THEN 'Doctores / Narvarte'
            WHEN lat BETWEEN 19.440 AND 19.465 AND lon BETWEEN -99.145 AND -99.120 THEN 'Tlatelolco / Tepito'
            ELSE 'Otra Zona' END AS neighborhood_cluster
FROM station_snapshots
