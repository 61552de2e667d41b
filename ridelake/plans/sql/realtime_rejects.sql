-- uses: poll_routes
SELECT DISTINCT response_id, request_key, timezone('UTC', call_timestamp) AS call_timestamp, status,
    CASE WHEN request_key IS NULL THEN 'null_key' WHEN status IS NULL THEN 'no_answer'
        WHEN status != 200 THEN 'http_status' WHEN routes IS NULL THEN 'bad_payload'
        WHEN unusable > 0 THEN 'bad_route'
    END AS reason,
    if(reason = 'bad_route', unusable, NULL)::INT AS bad_routes
FROM (
    SELECT *, len([
        route FOR route IN routes IF (route ->> 'pattern') IS NULL OR (route ->> 'times') IS NULL
    ]) AS unusable
    FROM poll_routes
)
WHERE reason IS NOT NULL
