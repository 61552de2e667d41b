-- uses: extract_stop_occupancy
SELECT routeDirection AS route_direction, timeSlot AS time_slot,
    count(DISTINCT stop_id) AS stop_count,
    count(DISTINCT stop_id) FILTER (occupancy >= 0.8) AS crowded_stops,
    avg(occupancy) AS mean_occupancy, max(occupancy) AS max_occupancy,
    first(stop_id ORDER BY occupancy DESC, stop_id) AS busiest_stop_id
FROM extract_stop_occupancy
WHERE occupancy IS NOT NULL AND timeSlot IS NOT NULL
GROUP BY ALL
