-- uses: live_readings, dim_stop
SELECT coalesce(d.city_code, 'UNKNOWN') AS city_code, date_trunc('hour', seen) AS hour_start,
    count(*) AS readings, count(*) FILTER (arrival_delay > 300) AS late_readings,
    avg(arrival_delay) AS mean_delay
FROM live_readings LEFT JOIN (SELECT DISTINCT stop_id, city_code FROM dim_stop) d USING (stop_id)
GROUP BY ALL
