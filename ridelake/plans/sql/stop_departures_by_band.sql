-- uses: dated_calls, band_minutes
SELECT stop_code, isodow(service_date) > 5 AS weekend, timelaps, count(*) AS departures,
    count(DISTINCT route_id) AS route_count, count(DISTINCT service_date) AS day_count
FROM dated_calls JOIN band_minutes ON minute = departure // 60 % 1440
GROUP BY ALL
