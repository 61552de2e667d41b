-- uses: passage_delays
SELECT line_id, from_stop_id, to_stop_id, count(*) AS runs, avg(gain) AS mean_gain,
    median(gain::DOUBLE) AS median_gain, count(*) FILTER (gain > 60) AS slow_runs
FROM (
    SELECT line_id, stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
        lead(delay::BIGINT) OVER run - delay AS gain
    FROM passage_delays
    WINDOW run AS (
        PARTITION BY pattern_id, trip_id, service_day ORDER BY scheduled_arrival, stop_id, delay
    )
)
WHERE to_stop_id IS NOT NULL
GROUP BY ALL
