-- uses: crawled_records
SELECT record ->> 'ref_insee' AS ref_insee, record ->> 'commune' AS commune,
    (record ->> 'surf_ha')::DOUBLE AS surf_ha, record ->> 'epci' AS epci,
    record ->> 'bassin_air' AS bassin_air
FROM crawled_records WHERE endpoint = 'cities'
