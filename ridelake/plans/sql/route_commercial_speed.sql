-- uses: calls, service_dates
WITH places AS (
    SELECT DISTINCT ON (code) code AS stop_code, radians(lat) AS north, radians(lon) AS east
    FROM line_stops WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY lat, lon
), legs AS (
    SELECT trip_id, arrival - lag(arrival) OVER along AS seconds,
        111.18957696 * degrees(2 * asin(sqrt(
            sin((north - lag(north) OVER along) / 2) ** 2
            + cos(north) * cos(lag(north) OVER along) * sin((east - lag(east) OVER along) / 2) ** 2
        ))) AS km
    FROM calls LEFT JOIN places USING (stop_code)
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT route_id, count(*) AS legs, sum(km) AS vehicle_km, sum(seconds) / 3600 AS vehicle_hours,
    vehicle_km / vehicle_hours AS speed_kmh
FROM legs JOIN trips USING (trip_id) JOIN service_dates USING (service_id)
WHERE seconds > 0 AND km IS NOT NULL
GROUP BY route_id
