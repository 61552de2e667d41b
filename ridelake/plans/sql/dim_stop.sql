SELECT s.id AS stop_id, upper(s.name) AS stop_name, s.lat AS latitude, s.lon AS longitude,
    coalesce(MAP {1: 'OUI', 0: 'NON'}[wheelchair_boarding], 'INCONNU') AS pmr_access,
    s.clustergtfsid AS cluster_code, upper(c.name) AS cluster_name,
    CASE WHEN lower(trim(visible)) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(visible)) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS top_visible_cluster,
    c.lat AS cluster_latitude, c.lon AS cluster_longitude, ref_insee AS city_code,
    commune AS city_name, surf_ha AS city_surface, epci AS city_epci, bassin_air AS city_area
FROM (SELECT DISTINCT * EXCLUDE (code, line_id, way_order) FROM line_stops) s
JOIN cities ON upper(commune) = upper(s.city) AND ref_insee IS NOT NULL
LEFT JOIN stops ON stop_code = split_part(s.id, ':', 2) AND s.id IS NOT NULL
LEFT JOIN (SELECT DISTINCT * EXCLUDE (line_id, way_order) FROM line_clusters) c ON c.code = s.cluster
