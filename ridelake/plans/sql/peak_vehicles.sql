-- uses: dated_calls
WITH runs AS (
    SELECT route_id, service_date, trip_id, min(departure) AS since, max(arrival) AS until
    FROM dated_calls GROUP BY ALL HAVING until > since
)
SELECT route_id, service_date, count(*) AS trip_count, sum(until - since)::BIGINT AS service_seconds,
    max(under_way) AS peak_trips, first(since ORDER BY under_way DESC, since) AS peak_at
FROM (
    SELECT a.*, count(*) AS under_way
    FROM runs a JOIN runs b USING (route_id, service_date)
    WHERE b.since <= a.since AND a.since < b.until
    GROUP BY ALL
)
GROUP BY ALL
