-- uses: fact_services, passage_delays
WITH sightings AS (
    SELECT * REPLACE (regexp_replace(trip_id, '^[^:]*:', '') AS trip_id),
        strftime(make_timestamp(service_day * 1000000), '%Y%m%d')::INT AS service_date_id
    FROM (
        SELECT trip_id, service_day, call_timestamp, realtime_state FROM realtime_log
        UNION ALL BY NAME
        SELECT trip_id, service_day, scheduled_arrival, delay FROM passage_delays
    )
)
SELECT service_date_id, line_id, trip_id,
    CASE WHEN count(call_timestamp) = 0 THEN 'unseen'
        WHEN first(realtime_state ORDER BY call_timestamp DESC, realtime_state = 'CANCELED' DESC) = 'CANCELED'
            THEN 'cancelled'
        WHEN count(delay) > 0 THEN 'tracked' ELSE 'untracked' END AS status,
    count(delay) AS passages, first(delay ORDER BY scheduled_arrival, delay DESC) AS first_delay,
    first(delay ORDER BY scheduled_arrival DESC, delay DESC) AS last_delay, max(delay) AS max_delay
FROM (SELECT DISTINCT service_date_id, line_id, trip_id FROM fact_services)
LEFT JOIN sightings USING (service_date_id, trip_id)
GROUP BY service_date_id, line_id, trip_id
