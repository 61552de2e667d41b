-- uses: poll_routes
WITH polled AS (
    SELECT request_key AS cluster_id,
        time_bucket(INTERVAL 30 MINUTE, timezone('UTC', call_timestamp)) AS slot,
        count(DISTINCT response_id) AS responses, bool_or(routes IS NOT NULL) AS good
    FROM poll_routes WHERE request_key IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT *, count(*) FILTER (good) OVER (PARTITION BY cluster_id ORDER BY slot DESC) AS good_after
    FROM (
        SELECT cluster_id, unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
        FROM polled GROUP BY cluster_id
    )
    LEFT JOIN polled USING (cluster_id, slot)
)
SELECT cluster_id, min(slot) AS outage_start, max(slot) + INTERVAL 30 MINUTE AS outage_end,
    count(*) AS half_hours, count(*) - count(responses) AS missed_polls,
    coalesce(sum(responses), 0)::BIGINT AS failed_responses, good_after > 0 AS recovered
FROM expected WHERE good IS NOT TRUE
GROUP BY cluster_id, good_after
