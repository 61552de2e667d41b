-- uses: live_readings
SELECT line_id, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS readings,
    count(DISTINCT cluster_id) AS cluster_count, max(arrival_delay) AS max_delay
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY line_id ORDER BY seen) AS episode
    FROM (
        SELECT *,
            seen > lag(seen) OVER (PARTITION BY line_id ORDER BY seen) + INTERVAL 45 MINUTE AS opens
        FROM live_readings WHERE arrival_delay > 600
    )
)
GROUP BY line_id, episode
