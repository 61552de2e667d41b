-- uses: passage_delays
SELECT line_id, service_date, count(*) AS passages, count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time, count(*) FILTER (delay > 300) AS late,
    on_time / passages AS on_time_share, avg(delay) AS mean_delay,
    median(delay::DOUBLE) AS median_delay
FROM passage_delays GROUP BY line_id, service_date
