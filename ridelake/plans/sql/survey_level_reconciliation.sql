-- uses: survey_od
WITH broken_down AS (
    SELECT *, len([level FOR level IN [line_direction, timelaps, goal] IF level != 'ALL']) AS depth
    FROM survey_od
)
SELECT *, abs(detail_total - overall_total) < 0.01 AS agrees
FROM (
    SELECT line,
        CASE WHEN line_direction != 'ALL' THEN 'line_direction'
            WHEN timelaps != 'ALL' THEN 'timelaps' ELSE 'goal' END AS dimension,
        count(DISTINCT (line_direction, timelaps, goal)) AS levels,
        sum(coalesce(passengers_count, 0)) AS detail_total
    FROM broken_down WHERE depth = 1 GROUP BY ALL
)
LEFT JOIN (
    SELECT line, sum(coalesce(passengers_count, 0)) AS overall_total
    FROM broken_down WHERE depth = 0 GROUP BY line
) USING (line)
