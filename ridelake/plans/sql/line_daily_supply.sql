-- uses: fact_services, dim_line
WITH days AS (
    SELECT line_id, service_date_id, strptime(service_date_id::VARCHAR, '%Y%m%d')::DATE AS day,
        count(DISTINCT trip_id) AS trip_count,
        count(DISTINCT trip_id) FILTER (top_bikes_allowed = 1) AS bike_trips
    FROM fact_services GROUP BY ALL
)
SELECT d.line_id, d.service_date_id, isodow(d.day) > 5 AS weekend, d.trip_count, d.bike_trips,
    d.trip_count * (SELECT max(transport_capacity) FROM dim_line WHERE line_id = d.line_id) AS places,
    d.trip_count - earlier.trip_count AS change_from_last_week
FROM days d LEFT JOIN days earlier ON earlier.line_id = d.line_id AND earlier.day = d.day - 7
