-- uses: calls, stop_call_timings_seconds
SELECT trip_id, arg_min(stop_code, stop_sequence) AS origin_code,
    arg_max(stop_code, stop_sequence) AS end_code,
    first(departure_time ORDER BY departure, departure_time) FILTER (departure IS NOT NULL) AS departure_time,
    last(arrival_time ORDER BY arrival, arrival_time) FILTER (arrival IS NOT NULL) AS arrival_time,
    count(*) AS nb_stops,
    sum(departure - arrival)::BIGINT AS cum_break_duration,
    max(arrival) - min(departure) AS trip_duration,
    avg(from_prev_stop_duration) AS avg_duration_between_two_stops
FROM calls JOIN stop_call_timings_seconds USING (trip_id, stop_sequence)
GROUP BY trip_id
