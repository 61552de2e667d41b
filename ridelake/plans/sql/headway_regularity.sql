-- uses: passage_delays
SELECT line_id, stop_id, count(*) AS pairs, avg(planned) AS mean_planned_gap,
    avg(abs(actual - planned)) AS mean_deviation, count(*) FILTER (2 * actual < planned) AS bunched
FROM (
    SELECT line_id, stop_id, lead(due) OVER queue - due AS planned,
        lead(due + delay) OVER queue - (due + delay) AS actual
    FROM (SELECT *, scheduled_arrival::BIGINT AS due FROM passage_delays)
    WINDOW queue AS (PARTITION BY line_id, stop_id, service_day ORDER BY due, delay)
)
WHERE planned BETWEEN 1 AND 3600
GROUP BY ALL
