-- uses: poll_routes
SELECT code AS cluster_id, count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (routes IS NOT NULL) AS good_responses,
    timezone('UTC', max(call_timestamp) FILTER (routes IS NOT NULL)) AS last_good_poll
FROM (SELECT DISTINCT code FROM line_clusters WHERE contains(code, 'SEM:'))
LEFT JOIN poll_routes ON request_key = code
GROUP BY code
