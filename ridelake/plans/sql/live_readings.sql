SELECT cluster_id, pattern_id, stop_id, trip_id, service_day, scheduled_arrival,
    array_to_string(string_split(pattern_id, ':')[1:2], ':') AS line_id,
    timezone('UTC', call_timestamp) AS seen, arrival_delay
FROM realtime_log
WHERE realtime AND arrival_delay IS NOT NULL AND pattern_id || stop_id || trip_id IS NOT NULL
    AND service_day IS NOT NULL AND scheduled_arrival IS NOT NULL
