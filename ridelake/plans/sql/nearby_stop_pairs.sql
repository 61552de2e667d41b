WITH places AS (
    SELECT DISTINCT ON (id) id, radians(lat) AS north, radians(lon) AS east, lines
    FROM line_stops
    JOIN (SELECT id, list(DISTINCT line_id) AS lines FROM line_stops GROUP BY id) USING (id)
    WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY lat, lon
)
SELECT a.id AS stop_id, b.id AS other_stop_id,
    111189.57696 * degrees(2 * asin(sqrt(
        sin((b.north - a.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
    ))) AS metres,
    len(list_intersect(a.lines, b.lines)) AS shared_lines
FROM places a JOIN places b ON a.id < b.id
WHERE metres <= 300
