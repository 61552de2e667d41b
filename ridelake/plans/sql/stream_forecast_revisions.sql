-- uses: live_readings
SELECT DISTINCT a.* EXCLUDE (line_id, seen, arrival_delay),
    a.seen AS earlier_seen, a.arrival_delay AS earlier_delay,
    b.seen AS later_seen, b.arrival_delay AS later_delay,
    b.arrival_delay::BIGINT - a.arrival_delay AS revision
FROM live_readings a
JOIN live_readings b USING (cluster_id, pattern_id, stop_id, trip_id, service_day, scheduled_arrival)
WHERE b.seen > a.seen AND b.seen <= a.seen + INTERVAL 45 MINUTE AND abs(revision) >= 120
