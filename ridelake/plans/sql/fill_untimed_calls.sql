-- uses: calls
WITH placed AS (
    SELECT calls.*, place, lag(place) OVER along AS before,
        max(stop_sequence) FILTER (coalesce(arrival, departure) IS NOT NULL) OVER along AS since,
        min(stop_sequence) FILTER (coalesce(arrival, departure) IS NOT NULL) OVER back AS until
    FROM calls
    LEFT JOIN (
        SELECT code, min({lat: lat, lon: lon}) AS place FROM line_stops WHERE lat + lon IS NOT NULL GROUP BY code
    ) ON code = stop_code
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence),
        back AS (PARTITION BY trip_id ORDER BY stop_sequence DESC)
), legs AS (
    SELECT trip_id, stop_sequence AS ends_at,
        sin(radians(place.lat - before.lat) / 2) ** 2
            + cos(radians(place.lat)) * cos(radians(before.lat)) * sin(radians(place.lon - before.lon) / 2) ** 2
            AS haversine,
        atan2(sqrt(haversine), sqrt(1 - haversine)) AS arc
    FROM placed
), stretches AS (
    SELECT trip_id, stop_sequence, count(arc) = count(*) AND sum(arc) > 0 AS measured,
        if(measured, sum(arc) FILTER (ends_at <= stop_sequence) / sum(arc), avg((ends_at <= stop_sequence)::INT))
            AS share
    FROM placed JOIN legs USING (trip_id)
    WHERE ends_at > since AND ends_at <= until
    GROUP BY trip_id, stop_sequence
)
SELECT trip_id, stop_sequence, stop_id, coalesce(arrival, departure, estimate) AS arrival_seconds,
    coalesce(departure, arrival, estimate) AS departure_seconds,
    CASE WHEN arrival + departure IS NOT NULL THEN 'given' WHEN since = until THEN 'copied'
        WHEN measured THEN 'by_distance' WHEN NOT measured THEN 'by_order' ELSE 'unknown' END AS source
FROM (
    SELECT *, left_at + (reached_at - left_at) * share AS estimate
    FROM placed
    LEFT JOIN stretches USING (trip_id, stop_sequence)
    LEFT JOIN (SELECT trip_id, stop_sequence AS since, coalesce(departure, arrival) AS left_at FROM calls)
        USING (trip_id, since)
    LEFT JOIN (SELECT trip_id, stop_sequence AS until, coalesce(arrival, departure) AS reached_at FROM calls)
        USING (trip_id, until)
)
