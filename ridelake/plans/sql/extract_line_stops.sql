-- uses: crawled_records
SELECT record ->> 'id' AS id, record ->> 'code' AS code, record ->> 'name' AS name,
    (record ->> 'lat')::DOUBLE AS lat, (record ->> 'lon')::DOUBLE AS lon,
    record ->> 'clusterGtfsId' AS clustergtfsid, record ->> 'city' AS city,
    record ->> 'cluster' AS cluster, request_key AS line_id, way_order
FROM crawled_records WHERE endpoint = 'stops'
