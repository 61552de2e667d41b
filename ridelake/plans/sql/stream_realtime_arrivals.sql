-- uses: poll_routes
SELECT timezone('UTC', call_timestamp) AS call_timestamp, request_key AS cluster_id,
    pattern ->> 'id' AS pattern_id, pattern ->> 'desc' AS pattern_desc,
    (pattern ->> 'dir')::INT AS pattern_dir, pattern ->> 'lastStop' AS pattern_last_stop,
    entry ->> 'stopId' AS stop_id,
    (entry ->> 'scheduledArrival')::INT AS scheduled_arrival,
    (entry ->> 'scheduledDeparture')::INT AS scheduled_departure,
    (entry ->> 'realtimeArrival')::INT AS realtime_arrival,
    (entry ->> 'realtimeDeparture')::INT AS realtime_departure,
    (entry ->> 'arrivalDelay')::INT AS arrival_delay,
    (entry ->> 'departureDelay')::INT AS departure_delay,
    (entry ->> 'timepoint')::BOOLEAN AS timepoint, (entry ->> 'realtime')::BOOLEAN AS realtime,
    entry ->> 'realtimeState' AS realtime_state, (entry ->> 'serviceDay')::BIGINT AS service_day,
    entry ->> 'tripId' AS trip_id, entry ->> 'headsign' AS headsign
FROM (
    SELECT call_timestamp, request_key, route -> 'pattern' AS pattern,
        unnest(route -> '$.times[*]') AS entry
    FROM (SELECT call_timestamp, request_key, unnest(routes) AS route FROM poll_routes)
)
WHERE request_key IS NOT NULL AND json_type(pattern) = 'OBJECT'
