-- uses: poll_routes
SELECT time_bucket(INTERVAL 30 MINUTE, timezone('UTC', call_timestamp)) AS window_start,
    coalesce(left(request_key, 3), 'NONE') AS network, count(*) AS responses,
    count(*) - count(listed) AS failed, count(*) FILTER (listed = 0) AS empty_responses,
    coalesce(sum(listed), 0)::BIGINT AS routes
FROM (SELECT DISTINCT response_id, request_key, call_timestamp, len(routes) AS listed FROM poll_routes)
GROUP BY ALL
