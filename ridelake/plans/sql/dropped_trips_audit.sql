-- uses: calls, dim_stop, fact_services
WITH ends AS (
    SELECT trip_id, any_value(stop_code) FILTER (stop_sequence = 1) AS first_code,
        arg_max(stop_code, stop_sequence) AS last_code
    FROM calls GROUP BY trip_id
), listed AS (
    SELECT code FROM line_stops JOIN dim_stop ON stop_id = id
)
SELECT trip_id, route_id,
    CASE WHEN trips.trip_id IS NULL THEN 'no_trip'
        WHEN ends.trip_id IS NULL THEN 'no_calls'
        WHEN first_code IS NULL THEN 'no_first_call'
        WHEN NOT EXISTS (FROM line_stops WHERE code = first_code)
            OR NOT EXISTS (FROM line_stops WHERE code = last_code) THEN 'unknown_stop'
        WHEN NOT EXISTS (FROM listed WHERE code = first_code)
            OR NOT EXISTS (FROM listed WHERE code = last_code) THEN 'stop_not_in_dimension'
        WHEN NOT EXISTS (
            FROM transit_lines WHERE shortname = route_id AND id IN (SELECT gtfsid FROM transit_lines)
        ) THEN 'unknown_line'
        ELSE 'no_date'
    END AS reason
FROM trips FULL JOIN ends USING (trip_id)
WHERE trip_id NOT IN (SELECT trip_id FROM fact_services)
