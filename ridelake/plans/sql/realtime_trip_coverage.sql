-- uses: service_dates
WITH sightings AS (
    SELECT regexp_replace(trip_id, '^[^:]*:', '') AS trip_id, realtime, realtime_state,
        make_timestamp(service_day * 1000000)::DATE AS service_date
    FROM realtime_log WHERE trip_id IS NOT NULL AND service_day IS NOT NULL
)
SELECT route_id, service_date, count(DISTINCT trips.trip_id) AS scheduled_trips,
    count(DISTINCT s.trip_id) AS seen_trips,
    count(DISTINCT s.trip_id) FILTER (realtime) AS tracked_trips,
    count(DISTINCT s.trip_id) FILTER (realtime_state = 'CANCELED') AS cancelled_trips,
    tracked_trips / scheduled_trips AS coverage
FROM trips JOIN service_dates USING (service_id) LEFT JOIN sightings s USING (trip_id, service_date)
WHERE service_date IN (SELECT service_date FROM sightings)
GROUP BY route_id, service_date
