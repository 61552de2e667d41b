-- uses: calls
WITH itineraries AS (
    SELECT trip_id, route_id, service_id, count(*)::INT AS stop_count,
        string_agg(stop_code, '>' ORDER BY stop_sequence) AS stop_codes,
        list([arrival_time, departure_time] ORDER BY stop_sequence) AS times
    FROM calls JOIN trips USING (trip_id) GROUP BY ALL
)
SELECT route_id,
    row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, min(trip_id))::INT AS pattern_rank,
    stop_codes, stop_count, count(*) AS trip_count, count(*) FILTER (repeated) AS duplicate_trips,
    min(trip_id) AS first_trip_id
FROM (
    SELECT *,
        trip_id > min(trip_id) OVER (PARTITION BY route_id, stop_codes, service_id, times) AS repeated
    FROM itineraries
)
GROUP BY route_id, stop_codes, stop_count
