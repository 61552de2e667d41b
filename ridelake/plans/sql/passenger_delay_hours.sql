-- uses: survey_od, passage_delays, band_minutes
SELECT line, timelaps, passengers, coalesce(passages, 0) AS passages,
    coalesce(suspect_passages, 0) AS suspect_passages, mean_lateness,
    passengers * mean_lateness / 3600 AS lost_hours
FROM (
    SELECT line, timelaps, sum(coalesce(passengers_count, 0)) AS passengers
    FROM survey_od WHERE line_direction = 'ALL' AND goal = 'ALL' AND timelaps != 'ALL' GROUP BY ALL
)
LEFT JOIN (
    SELECT shortname AS line, timelaps, count(*) AS passages,
        count(*) FILTER (delay NOT BETWEEN -7200 AND 7200) AS suspect_passages,
        avg(greatest(delay, 0)) AS mean_lateness
    FROM passage_delays
    JOIN (SELECT DISTINCT id, shortname FROM transit_lines) ON id = line_id
    JOIN band_minutes ON minute = (scheduled_arrival % 86400 + 86400) % 86400 // 60
    WHERE isodow(service_date) <= 5
    GROUP BY ALL
) USING (line, timelaps)
