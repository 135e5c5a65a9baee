-- history: whole
WITH ${zoned_rows}
SELECT station_id, hour_of_day,
       CAST(count(*) AS BIGINT) AS polls,
       CAST(count(depletion_velocity_per_min) AS BIGINT) AS measured_polls,
       ${r4(avg(depletion_velocity_per_min))} AS avg_depletion_velocity,
       ${r4(avg(dock_fill_velocity_per_min))} AS avg_dock_fill_velocity,
       ${r4(CAST(count(*) FILTER (WHERE depletion_velocity_per_min <= -0.05) AS DOUBLE) / nullif(count(depletion_velocity_per_min), 0))} AS draining_share,
       CAST(count(*) FILTER (WHERE depletion_velocity_per_min <= -0.5) AS BIGINT) AS critical_drain_polls
FROM velocity
GROUP BY station_id, hour_of_day
