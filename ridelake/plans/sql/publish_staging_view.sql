-- uses: dim_stop, extract_line_stops, extract_line_clusters, extract_cities
WITH sides AS (
    SELECT city_code, stop_id, true AS saved FROM dim_stop
    UNION ALL
    SELECT ref_insee, s.id, false
    FROM (SELECT DISTINCT * EXCLUDE (code, line_id, way_order) FROM extract_line_stops) s
    JOIN extract_cities ON upper(commune) = upper(s.city) AND ref_insee IS NOT NULL
    LEFT JOIN stops ON stop_code = split_part(s.id, ':', 2) AND s.id IS NOT NULL
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (line_id, way_order) FROM extract_line_clusters) c
        ON c.code = s.cluster
)
SELECT city_code, count(*) FILTER (saved) AS table_rows, count(*) FILTER (NOT saved) AS view_rows,
    count(DISTINCT stop_id) - count(DISTINCT stop_id) FILTER (saved) AS stops_gained,
    count(DISTINCT stop_id) - count(DISTINCT stop_id) FILTER (NOT saved) AS stops_lost,
    count(DISTINCT stop_id) - stops_gained - stops_lost AS stops_kept
FROM sides
GROUP BY city_code
