-- uses: live_readings, passage_delays
SELECT line_id, least(horizon // 600 * 10, 90)::INT AS horizon_minutes, count(*) AS readings,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM (
    SELECT line_id, arrival_delay::BIGINT - delay AS miss,
        service_day + scheduled_arrival + delay - epoch_us(seen) // 1000000 AS horizon
    FROM (SELECT DISTINCT * FROM live_readings) NATURAL JOIN passage_delays
    WHERE seen < last_seen
)
WHERE horizon >= 0
GROUP BY ALL
