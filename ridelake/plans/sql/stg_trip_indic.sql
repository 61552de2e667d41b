SELECT *, departure_time_number - arrival_time_number AS stop_duration,
    arrival_time_number - last(departure_time_number) OVER earlier AS from_prev_stop_duration,
    arrival_time_number - min(arrival_time_number) OVER earlier AS cum_trip_duration,
    max(arrival_time_number) OVER trip - min(departure_time_number) OVER trip AS total_trip_duration
FROM (
    SELECT trip_id, stop_id, arrival_time, departure_time,
        CASE WHEN departure_time SIMILAR TO '\d?\d:\d\d:\d\d'
            THEN replace(departure_time, ':', '')::INT END AS departure_time_number,
        CASE WHEN arrival_time SIMILAR TO '\d?\d:\d\d:\d\d'
            THEN replace(arrival_time, ':', '')::INT END AS arrival_time_number,
        stop_sequence
    FROM stop_times
)
WINDOW trip AS (PARTITION BY trip_id),
    earlier AS (
        PARTITION BY trip_id ORDER BY stop_sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
