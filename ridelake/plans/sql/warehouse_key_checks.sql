-- uses: dim_line, dim_stop
SELECT model_name, if(key_value IS NULL, 'not_null', 'unique') AS test_name, key_value,
    count(*) AS row_count
FROM (
    SELECT 'dim_line' AS model_name, line_id AS key_value FROM dim_line
    UNION ALL SELECT 'dim_stop', stop_id FROM dim_stop
)
GROUP BY model_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
