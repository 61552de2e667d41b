-- uses: stg_trip_indic, calls, service_dates, dim_stop
SELECT DISTINCT strftime(service_date, '%Y%m%d')::INT AS service_date_id,
    origin.id AS departure_stop_id, terminus.id AS arrival_stop_id, line.id AS line_id, trip_id,
    service_id, timings.* EXCLUDE (trip_id), bikes_allowed AS top_bikes_allowed
FROM trips
JOIN service_dates USING (service_id)
JOIN (
    SELECT trip_id, min(departure_time) AS departure_time, max(arrival_time) AS arrival_time,
        count(DISTINCT stop_sequence) AS nb_stops, sum(stop_duration)::BIGINT AS cum_break_duration,
        any_value(total_trip_duration) AS trip_duration,
        avg(from_prev_stop_duration) AS avg_duration_between_two_stops
    FROM stg_trip_indic GROUP BY trip_id
) timings USING (trip_id)
JOIN (
    SELECT trip_id, any_value(stop_code) FILTER (stop_sequence = 1) AS first_code,
        arg_max(stop_code, stop_sequence) AS last_code
    FROM calls GROUP BY trip_id
) USING (trip_id)
JOIN (SELECT DISTINCT id, code FROM line_stops) origin ON origin.code = first_code
JOIN (SELECT DISTINCT id, code FROM line_stops) terminus ON terminus.code = last_code
JOIN transit_lines line ON shortname = route_id
WHERE year(service_date) BETWEEN 1970 AND 2049
    AND origin.id IN (SELECT stop_id FROM dim_stop)
    AND terminus.id IN (SELECT stop_id FROM dim_stop)
    AND line.id IN (SELECT gtfsid FROM transit_lines)
