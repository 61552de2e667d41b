-- uses: survey_by_line
WITH reported AS (
    SELECT line, target_line, up_down, sum(coalesce(passengers_count, 0)) AS passengers
    FROM survey_by_line WHERE (line_direction, timelaps, goal) = ('ALL', 'ALL', 'ALL') GROUP BY ALL
)
SELECT *, list_avg([reported_leaving, reported_joining]) AS estimate
FROM (
    SELECT line AS from_line, target_line AS to_line, passengers AS reported_leaving
    FROM reported WHERE up_down = 'down'
)
FULL JOIN (
    SELECT target_line AS from_line, line AS to_line, passengers AS reported_joining
    FROM reported WHERE up_down = 'up'
) USING (from_line, to_line)
