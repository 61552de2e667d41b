-- uses: live_readings
SELECT * EXCLUDE (line_id, seen, arrival_delay),
    min(seen) AS first_seen, first(arrival_delay ORDER BY seen, arrival_delay DESC) AS first_delay,
    max(seen) AS last_seen, last(arrival_delay ORDER BY seen, arrival_delay) AS delay
FROM live_readings GROUP BY ALL
