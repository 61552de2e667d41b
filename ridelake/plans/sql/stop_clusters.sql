SELECT code AS stop_code, min(cluster) AS cluster_code
FROM line_stops WHERE cluster IS NOT NULL GROUP BY code
