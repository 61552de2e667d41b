WITH lines AS (
    SELECT line_id, list(DISTINCT code) AS codes FROM line_clusters WHERE code IS NOT NULL GROUP BY ALL
)
SELECT a.line_id, b.line_id AS other_line_id, len(list_intersect(a.codes, b.codes)) AS shared_clusters,
    shared_clusters / list_unique(a.codes || b.codes) AS jaccard,
    shared_clusters / least(len(a.codes), len(b.codes)) AS containment
FROM lines a JOIN lines b ON a.line_id < b.line_id
WHERE shared_clusters >= 3
