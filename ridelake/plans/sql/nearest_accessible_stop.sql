-- uses: dim_stop
WITH places AS (
    SELECT DISTINCT ON (stop_id) stop_id, radians(latitude) AS north, radians(longitude) AS east,
        accessible
    FROM dim_stop
    JOIN (SELECT stop_id, bool_or(pmr_access = 'OUI') AS accessible FROM dim_stop GROUP BY stop_id)
        USING (stop_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL ORDER BY latitude, longitude
), options AS (
    SELECT a.stop_id, b.stop_id AS other_id,
        111189.57696 * degrees(2 * asin(sqrt(
            sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
        ))) AS distance
    FROM places a JOIN places b ON b.accessible
    WHERE distance <= 1000
)
SELECT stop_id, count(other_id) AS alternatives,
    first(other_id ORDER BY distance, other_id) AS nearest_stop_id, min(distance) AS metres
FROM places LEFT JOIN options USING (stop_id)
WHERE NOT accessible
GROUP BY stop_id
