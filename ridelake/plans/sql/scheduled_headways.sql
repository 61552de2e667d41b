-- uses: dated_calls
SELECT route_id, stop_code, service_date, count(*) AS departures, min(departure) AS first_departure,
    max(departure) AS last_departure, max(gap) AS max_gap,
    sum(gap ** 2) / nullif(2 * sum(gap), 0) AS expected_wait
FROM (
    SELECT *, departure - lag(departure) OVER (
        PARTITION BY route_id, stop_code, service_date ORDER BY departure
    ) AS gap
    FROM dated_calls WHERE departure IS NOT NULL
)
GROUP BY ALL
