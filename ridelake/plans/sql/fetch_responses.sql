-- uses: latest_responses
SELECT endpoint, request_key,
    CASE endpoint WHEN 'schedules' THEN '/api/ficheHoraires/json?route=' || request_key
        WHEN 'occupancy' THEN '/api/stops/' || request_key || '/occupancy/json'
        ELSE '/api/routers/default/index/routes/' || request_key || '/' || endpoint
    END AS url_path,
    status, coalesce(status = 200, false) AS ok, if(ok, body, NULL) AS body,
    CASE WHEN response_id IS NULL THEN 'no recorded response'
        WHEN NOT ok THEN coalesce(nullif(error, ''), 'HTTP status ' || status, 'no answer')
    END AS error
FROM (
    SELECT unnest(['clusters', 'stops', 'schedules']) AS endpoint, id AS request_key FROM transit_lines
    UNION SELECT 'occupancy', id FROM line_stops
)
LEFT JOIN latest_responses USING (endpoint, request_key)
WHERE request_key IS NOT NULL
