-- uses: survey_od, calls, service_dates, band_minutes, dim_line
WITH weekday_runs AS (
    SELECT route_id, service_date, timelaps
    FROM trips
    JOIN service_dates USING (service_id)
    LEFT JOIN (SELECT trip_id, min(departure) // 60 % 1440 AS minute FROM calls GROUP BY trip_id)
        USING (trip_id)
    LEFT JOIN band_minutes USING (minute)
    WHERE isodow(service_date) <= 5
)
SELECT *, passengers / nullif(trips_per_day * capacity, 0) AS load_factor
FROM (
    SELECT line, timelaps, sum(coalesce(passengers_count, 0)) AS passengers,
        (
            SELECT count(*) FILTER (r.timelaps = d.timelaps) / greatest(count(DISTINCT service_date), 1)
            FROM weekday_runs r WHERE route_id = line
        ) AS trips_per_day,
        coalesce((SELECT max(transport_capacity) FROM dim_line WHERE short_name = line), 0) AS capacity
    FROM survey_od d
    WHERE line_direction = 'ALL' AND goal = 'ALL' AND timelaps != 'ALL'
    GROUP BY line, timelaps
)
