-- Each poll response with its routes, which are null if it is unusable.
SELECT * EXCLUDE (doc), CASE WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]' END AS routes
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
    FROM realtime_responses
)
