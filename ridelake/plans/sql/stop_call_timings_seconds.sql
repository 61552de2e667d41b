-- uses: calls
SELECT trip_id, stop_sequence, stop_id, arrival AS arrival_seconds, departure AS departure_seconds,
    departure - arrival AS stop_duration,
    arrival - lag(departure) OVER along AS from_prev_stop_duration,
    arrival - min(arrival) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS cum_trip_duration,
    max(arrival) OVER trip - min(departure) OVER trip AS total_trip_duration
FROM calls
WINDOW trip AS (PARTITION BY trip_id), along AS (PARTITION BY trip_id ORDER BY stop_sequence)
