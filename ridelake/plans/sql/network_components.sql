WITH RECURSIVE links AS (
    SELECT DISTINCT a.code, b.code AS other
    FROM line_clusters a JOIN line_clusters b USING (line_id)
    WHERE a.code IS NOT NULL AND b.code IS NOT NULL
), reach AS (
    FROM links
    UNION SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other
), placed AS (
    SELECT code, min(other) AS component FROM reach GROUP BY code
)
SELECT code AS cluster_code, component, component_clusters, component_lines
FROM placed
JOIN (
    SELECT component, count(DISTINCT code) AS component_clusters,
        count(DISTINCT line_id) AS component_lines
    FROM placed JOIN line_clusters USING (code) GROUP BY component
) USING (component)
