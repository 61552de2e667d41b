-- uses: fact_services, dim_line
SELECT (3 - grouping(week) - grouping(network) - grouping(vehicle))::INT AS depth,
    coalesce(week, 'ALL') AS iso_week, coalesce(network, 'ALL') AS reseau_name,
    coalesce(vehicle, 'ALL') AS transport_mode, count(*) AS runs,
    count(DISTINCT line_id) AS line_count, sum(capacity)::BIGINT AS places
FROM (
    SELECT DISTINCT line_id, trip_id, service_date_id,
        strftime(strptime(service_date_id::VARCHAR, '%Y%m%d'), '%G-W%V') AS week
    FROM fact_services
)
JOIN (
    SELECT line_id, max(reseau_name) AS network, coalesce(max(transport_mode), 'UNKNOWN') AS vehicle,
        max(transport_capacity) AS capacity
    FROM dim_line GROUP BY line_id
) USING (line_id)
GROUP BY ROLLUP (week, network, vehicle)
HAVING count(*) > 0
