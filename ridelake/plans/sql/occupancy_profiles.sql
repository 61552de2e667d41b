-- uses: extract_stop_occupancy
SELECT stop_id, route_direction, m / total AS morning, d / total AS midday, e / total AS evening,
    n / total AS night
FROM (
    SELECT stop_id, routeDirection AS route_direction,
        avg(occupancy) FILTER (timeSlot < '10:00') AS m,
        avg(occupancy) FILTER (timeSlot >= '10:00' AND timeSlot < '16:00') AS d,
        avg(occupancy) FILTER (timeSlot >= '16:00' AND timeSlot < '19:00') AS e,
        avg(occupancy) FILTER (timeSlot >= '19:00') AS n, m + d + e + n AS total
    FROM extract_stop_occupancy GROUP BY stop_id, routeDirection
)
WHERE total > 0
