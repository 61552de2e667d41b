-- uses: survey_od, survey_by_line, survey_by_mode
SELECT table_name, line, count(*) AS row_count, coalesce(sum(passengers_count), 0) AS passengers
FROM (
    SELECT 'updown_per_cluster_inout' AS table_name, line, passengers_count FROM survey_od
    UNION ALL SELECT 'updown_per_cluster_and_semline', line, passengers_count FROM survey_by_line
    UNION ALL SELECT 'updown_per_cluster_and_mode', line, passengers_count FROM survey_by_mode
)
GROUP BY ALL
