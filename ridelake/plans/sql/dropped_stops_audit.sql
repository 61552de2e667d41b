-- uses: dim_stop
SELECT id AS stop_id, city, count(DISTINCT line_id) AS line_count,
    CASE WHEN city IS NULL THEN 'no_city' WHEN count(commune) = 0 THEN 'unknown_city'
        WHEN count(ref_insee) = 0 OR bool_or(upper(commune) = upper(city)) THEN 'city_without_code'
        ELSE 'misspelt_city' END AS reason,
    min(ref_insee) AS suggested_city_code
FROM line_stops
LEFT JOIN cities ON strip_accents(upper(trim(commune))) = strip_accents(upper(trim(city)))
WHERE id IS NOT NULL AND NOT EXISTS (FROM dim_stop WHERE dim_stop.stop_id = id)
GROUP BY id, city
