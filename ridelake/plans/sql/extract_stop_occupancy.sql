-- uses: latest_responses
SELECT slots[place] AS timeSlot, direction.value[place] AS occupancy,
    direction.key AS routeDirection, request_key AS stop_id
FROM (
    SELECT request_key, (doc -> 'timeSlots')::VARCHAR[] AS slots,
        unnest(map_entries((doc -> '$.occupancy.routeDirection')::MAP(VARCHAR, DOUBLE[]))) AS direction
    FROM latest_responses WHERE endpoint = 'occupancy' AND json_type(doc) = 'OBJECT'
), unnest(generate_series(1, len(slots))) places(place)
WHERE place <= len(direction.value)
