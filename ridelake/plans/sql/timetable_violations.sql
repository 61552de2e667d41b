-- uses: calls
WITH placed AS (
    SELECT *, lag(stop_sequence) OVER along IS NULL AS is_first,
        lead(stop_sequence) OVER along IS NULL AS is_last,
        lag(departure IGNORE NULLS) OVER along AS left_at
    FROM calls WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT * FROM (
    SELECT trip_id, stop_sequence, unnest([
        CASE WHEN (arrival IS NULL) != (arrival_time IS NULL)
            OR (departure IS NULL) != (departure_time IS NULL) THEN 'malformed_time' END,
        CASE WHEN (is_first OR is_last) AND (arrival_time IS NULL OR departure_time IS NULL)
            THEN 'untimed_end' END,
        CASE WHEN departure < arrival THEN 'leaves_before_arrival' END,
        CASE WHEN arrival < left_at THEN 'goes_back' END,
        CASE WHEN NOT EXISTS (FROM line_stops WHERE code = stop_code) THEN 'unknown_stop' END,
        CASE WHEN is_first AND trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip' END,
        CASE WHEN is_first AND is_last THEN 'single_call' END
    ]) AS rule, stop_id
    FROM placed
)
WHERE rule IS NOT NULL
