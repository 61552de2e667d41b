-- uses: dim_stop, fact_relation_stop_line
SELECT ref_insee AS city_code, min(commune) AS city_name, count(DISTINCT stop_id) AS stop_count,
    count(DISTINCT stop_id) FILTER (pmr_access = 'OUI') AS accessible_stops,
    count(DISTINCT line_id) AS line_count, accessible_stops / nullif(stop_count, 0) AS accessible_share,
    if(max(surf_ha) > 0, 100 * stop_count / max(surf_ha), NULL) AS stops_per_km2
FROM cities
LEFT JOIN dim_stop ON dim_stop.city_code = ref_insee
LEFT JOIN fact_relation_stop_line USING (stop_id)
WHERE ref_insee IS NOT NULL
GROUP BY ref_insee
