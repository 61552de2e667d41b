-- uses: dim_line, dim_stop
SELECT line_id, stop_id FROM line_stops JOIN dim_line USING (line_id) JOIN dim_stop ON stop_id = id
