-- uses: crawled_records, extract_lines, extract_line_stops, extract_stop_occupancy
WITH requests AS (
    SELECT endpoint, request_key FROM network_responses WHERE endpoint IN ('lines', 'cities')
    UNION SELECT unnest(['clusters', 'stops']), id FROM extract_lines
    UNION SELECT 'occupancy', id FROM extract_line_stops
    WHERE line_id IN (SELECT id FROM extract_lines)
), extracted AS (
    SELECT endpoint, request_key FROM crawled_records WHERE endpoint != 'occupancy'
    UNION ALL SELECT 'occupancy', stop_id FROM extract_stop_occupancy
)
SELECT endpoint, request_key,
    coalesce(json_type(doc) = if(endpoint = 'occupancy', 'OBJECT', 'ARRAY'), false) AS ok,
    coalesce(n, 0) AS row_count
FROM requests
LEFT JOIN latest_responses USING (endpoint, request_key)
LEFT JOIN (SELECT *, count(*) AS n FROM extracted GROUP BY ALL) USING (endpoint, request_key)
WHERE request_key IS NOT NULL
