-- uses: survey_od, survey_cluster_matching
WITH places AS (
    SELECT DISTINCT ON (code) code, radians(lat) AS north, radians(lon) AS east FROM line_clusters
    WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY lat, lon
)
SELECT *, passengers * km AS passenger_km
FROM (
    SELECT f.line, a.code AS up_cluster_code, b.code AS down_cluster_code,
        sum(passengers_count) AS passengers,
        111.18957696 * degrees(2 * asin(sqrt(
            sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
        ))) AS km
    FROM survey_od f
    JOIN survey_cluster_matching u ON u.line = f.line AND u.survey_name = up_cluster_name
    JOIN survey_cluster_matching d ON d.line = f.line AND d.survey_name = down_cluster_name
    JOIN places a ON a.code = u.cluster_code
    JOIN places b ON b.code = d.cluster_code
    WHERE passengers_count > 0 AND (line_direction, timelaps, goal) = ('ALL', 'ALL', 'ALL')
        AND a.code != b.code
    GROUP BY ALL
)
