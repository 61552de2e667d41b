WITH visits AS (
    SELECT DISTINCT ON (line_id, way_order) * FROM line_clusters
    ORDER BY code NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST
), legs AS (
    SELECT a.line_id, a.way_order, a.code AS from_code, b.code AS to_code,
        a.lat = b.lat OR a.lon = b.lon AS aligned,
        60 * 1.1515 * degrees(2 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS true_miles
    FROM visits a ASOF JOIN visits b ON a.line_id = b.line_id AND a.way_order < b.way_order
)
SELECT * EXCLUDE (aligned, true_miles), if(aligned, 0, true_miles) AS miles, miles * 1.609344 AS km,
    miles * 0.8684 AS nautical_miles, true_miles * 1.609344 AS true_km
FROM legs
