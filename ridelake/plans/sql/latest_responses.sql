-- The latest attempt of each request, and its JSON if it succeeded.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
FROM network_responses
QUALIFY row_number() OVER (
    PARTITION BY endpoint, request_key ORDER BY call_timestamp DESC, response_id DESC
) = 1
