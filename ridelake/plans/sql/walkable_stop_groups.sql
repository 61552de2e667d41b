-- uses: nearby_stop_pairs
WITH RECURSIVE walks AS (
    SELECT stop_id, other_stop_id FROM nearby_stop_pairs
    UNION SELECT other_stop_id, stop_id FROM nearby_stop_pairs
), reach AS (
    SELECT id, id AS other FROM line_stops WHERE id IS NOT NULL AND lat + lon IS NOT NULL
    UNION SELECT id, other_stop_id FROM reach JOIN walks ON stop_id = other
), placed AS (
    SELECT id, min(other) AS group_id FROM reach GROUP BY id
)
SELECT id AS stop_id, group_id, group_stops, group_lines
FROM placed
JOIN (
    SELECT group_id, count(DISTINCT id) AS group_stops, count(DISTINCT line_id) AS group_lines
    FROM placed JOIN line_stops USING (id) GROUP BY group_id
) USING (group_id)
