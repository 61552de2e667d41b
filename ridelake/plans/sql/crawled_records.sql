-- uses: latest_responses
SELECT endpoint, request_key, unnest(doc -> '$[*]') AS record,
    unnest(range(json_array_length(doc)::BIGINT))::INT AS way_order
FROM latest_responses
WHERE json_type(doc) = 'ARRAY'
