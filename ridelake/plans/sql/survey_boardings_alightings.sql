-- uses: survey_od
SELECT line, line_direction, timelaps, cluster_name, coalesce(sum(getting_on), 0) AS boardings,
    coalesce(sum(getting_off), 0) AS alightings
FROM (
    SELECT *, up_cluster_name AS cluster_name, passengers_count AS getting_on, 0 AS getting_off
    FROM survey_od
    UNION ALL SELECT *, down_cluster_name, 0, passengers_count FROM survey_od
)
WHERE goal = 'ALL'
GROUP BY ALL
