-- uses: dim_stop
SELECT DISTINCT * EXCLUDE (stop_id, stop_name, latitude, longitude, pmr_access) FROM dim_stop
