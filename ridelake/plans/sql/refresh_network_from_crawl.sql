-- uses: extract_lines, extract_line_stops, extract_line_clusters, extract_cities
WITH fresh_stops AS (
    SELECT s.id, ref_insee, wheelchair_boarding
    FROM (SELECT DISTINCT * EXCLUDE (code, line_id, way_order) FROM extract_line_stops) s
    JOIN extract_cities ON upper(commune) = upper(s.city) AND ref_insee IS NOT NULL
    LEFT JOIN stops ON stop_code = split_part(s.id, ':', 2)
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (line_id, way_order) FROM extract_line_clusters) c
        ON c.code = s.cluster
)
SELECT line_id, count(*) AS bridge_rows, count(DISTINCT s.id) AS stop_count,
    count(DISTINCT s.id) FILTER (wheelchair_boarding = 1) AS accessible_stops,
    count(DISTINCT ref_insee) AS city_count
FROM extract_line_stops s
JOIN fresh_stops USING (id)
JOIN extract_lines ON gtfsid = line_id
GROUP BY line_id
