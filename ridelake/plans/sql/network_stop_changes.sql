-- uses: extract_line_stops
WITH saved AS (
    SELECT line_id, id, list_sort(list(DISTINCT [name])) AS names,
        list_sort(list(DISTINCT [lat, lon])) AS places
    FROM line_stops WHERE id IS NOT NULL GROUP BY ALL
), crawled AS (
    SELECT line_id, id, list_sort(list(DISTINCT [name])) AS names,
        list_sort(list(DISTINCT [lat, lon])) AS places
    FROM extract_line_stops WHERE id IS NOT NULL GROUP BY ALL
)
SELECT line_id, id AS stop_id,
    CASE WHEN saved.names IS NULL THEN 'added' WHEN crawled.names IS NULL THEN 'removed'
        ELSE 'changed' END AS kind,
    saved.names != crawled.names AS renamed, saved.places != crawled.places AS moved
FROM saved FULL JOIN crawled USING (line_id, id)
WHERE line_id IN (SELECT line_id FROM saved INTERSECT SELECT line_id FROM crawled)
    AND (kind != 'changed' OR renamed OR moved)
