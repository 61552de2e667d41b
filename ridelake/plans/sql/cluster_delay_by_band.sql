-- uses: passage_delays, band_minutes
SELECT * EXCLUDE (delays), delays[(passages + 1) // 2] AS p50_delay,
    delays[(9 * passages + 9) // 10] AS p90_delay, delays[-1] AS max_delay
FROM (
    SELECT cluster_id, isodow(service_date) > 5 AS weekend, timelaps, count(*) AS passages,
        list(delay ORDER BY delay) AS delays
    FROM passage_delays JOIN band_minutes ON minute = (scheduled_arrival % 86400 + 86400) % 86400 // 60
    GROUP BY ALL
)
