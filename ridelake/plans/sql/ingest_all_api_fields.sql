-- uses: crawled_records
WITH cells AS (
    SELECT endpoint, row_count, key AS field, value, type
    FROM (SELECT endpoint, record, count(*) OVER (PARTITION BY endpoint) AS row_count FROM crawled_records),
        json_each(record)
    WHERE type != 'NULL'
), foreseen(endpoint, fields) AS (
    VALUES ('lines', 'id gtfsId shortName longName color textColor mode type'),
        ('cities', 'ref_insee commune surf_ha epci bassin_air'),
        ('clusters', 'id code city name visible lat lon'),
        ('stops', 'id code name lat lon clusterGtfsId city cluster')
)
SELECT endpoint, field, list_contains(string_split(fields, ' '), field) AS declared, row_count,
    count(*) AS filled, count(DISTINCT value ->> '$') FILTER (type = 'VARCHAR') AS distinct_texts,
    min(try_cast(value AS DOUBLE)) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS least_number,
    max(try_cast(value AS DOUBLE)) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS greatest_number
FROM cells JOIN foreseen USING (endpoint)
GROUP BY ALL
