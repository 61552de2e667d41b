-- uses: dated_calls, stop_clusters
WITH located AS (FROM dated_calls JOIN stop_clusters USING (stop_code))
SELECT cluster_code, service_date, count(*) AS arrivals,
    count(*) FILTER (onward > 0) AS connected_arrivals, sum(onward)::BIGINT AS connections
FROM (
    SELECT a.cluster_code, a.service_date, a.trip_id, a.stop_sequence, count(b.trip_id) AS onward
    FROM located a
    LEFT JOIN located b ON b.cluster_code = a.cluster_code AND b.service_date = a.service_date
        AND b.route_id != a.route_id AND b.departure BETWEEN a.arrival + 120 AND a.arrival + 600
    WHERE a.arrival IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
