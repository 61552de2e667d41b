-- uses: dim_stop, dim_cluster, dim_line, dim_time, stg_trip_indic
-- uses: fact_relation_stop_line, fact_services, fact_stop_flow
SELECT 'stg_stop_hierarchy' AS model_name, 'staging' AS layer, count(*) AS row_count FROM dim_stop
UNION ALL SELECT 'stg_trip_indic', 'staging', count(*) FROM stg_trip_indic
UNION ALL SELECT 'dim_stop', 'core', count(*) FROM dim_stop
UNION ALL SELECT 'dim_cluster', 'core', count(*) FROM dim_cluster
UNION ALL SELECT 'dim_line', 'core', count(*) FROM dim_line
UNION ALL SELECT 'dim_time', 'core', count(*) FROM dim_time
UNION ALL SELECT 'dim_calendar', 'core', DATE '2050-01-01' - DATE '1970-01-01'
UNION ALL SELECT 'fact_relation_stop_line', 'core', count(*) FROM fact_relation_stop_line
UNION ALL SELECT 'fact_services', 'core', count(*) FROM fact_services
UNION ALL SELECT 'fact_stop_flow', 'core', count(*) FROM fact_stop_flow
