-- uses: calls
SELECT a.trip_id, a.stop_id, scheduled_arrival,
    CASE WHEN count(c.trip_id) = 0 THEN 'unknown_trip'
        WHEN count(*) FILTER (stop_code = local_stop) = 0 THEN 'unknown_stop'
        WHEN count(arrival) FILTER (stop_code = local_stop) = 0 THEN 'untimed'
        WHEN count(*) FILTER (stop_code = local_stop AND arrival = scheduled_arrival) = 0
            THEN 'other_time'
    END AS reason,
    sightings, first_seen
FROM (
    SELECT trip_id, stop_id, scheduled_arrival, regexp_replace(stop_id, '^[^:]*:', '') AS local_stop,
        count(*) AS sightings, timezone('UTC', min(call_timestamp)) AS first_seen
    FROM realtime_log WHERE trip_id || stop_id IS NOT NULL AND scheduled_arrival IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN calls c ON c.trip_id = regexp_replace(a.trip_id, '^[^:]*:', '')
GROUP BY a.trip_id, a.stop_id, scheduled_arrival, sightings, first_seen
HAVING reason IS NOT NULL
