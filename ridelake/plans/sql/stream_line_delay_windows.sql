-- uses: live_readings
SELECT line_id, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*) AS readings,
    count(*) FILTER (arrival_delay > 300) AS late_readings, avg(arrival_delay) AS mean_delay,
    max(arrival_delay) AS max_delay
FROM (
    SELECT *,
        time_bucket(INTERVAL 30 MINUTE, seen) - to_minutes(unnest([0, 30, 60, 90])) AS window_start
    FROM live_readings
)
GROUP BY ALL
