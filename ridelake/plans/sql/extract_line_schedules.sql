-- uses: latest_responses
SELECT request_key AS line_id, key AS member,
    CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string' ELSE 'number'
    END AS kind,
    CASE type WHEN 'OBJECT' THEN len(json_keys(value))::INT
        WHEN 'ARRAY' THEN json_array_length(value)::INT
    END AS child_count,
    coalesce(value::VARCHAR, 'null') AS value_json
FROM latest_responses, json_each(doc)
WHERE endpoint = 'schedules' AND json_type(doc) IN ('OBJECT', 'ARRAY')
