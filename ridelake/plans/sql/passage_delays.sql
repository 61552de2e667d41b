-- uses: live_readings
SELECT * EXCLUDE (seen, arrival_delay), make_timestamp(service_day * 1000000)::DATE AS service_date,
    max(seen) AS last_seen, last(arrival_delay ORDER BY seen, arrival_delay) AS delay,
    count(DISTINCT seen) AS polls
FROM live_readings GROUP BY ALL
