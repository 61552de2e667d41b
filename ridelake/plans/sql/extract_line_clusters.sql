-- uses: crawled_records
SELECT record ->> 'id' AS id, record ->> 'code' AS code, record ->> 'city' AS city,
    record ->> 'name' AS name, (record ->> 'visible')::BOOLEAN AS visible,
    (record ->> 'lat')::DOUBLE AS lat, (record ->> 'lon')::DOUBLE AS lon, request_key AS line_id,
    way_order
FROM crawled_records WHERE endpoint = 'clusters'
