-- uses: fact_stop_flow
SELECT line, goal,
    row_number() OVER (
        PARTITION BY line, goal ORDER BY passengers DESC, up_cluster_name, down_cluster_name
    )::INT AS flow_rank,
    up_cluster_name, down_cluster_name, passengers,
    passengers / sum(passengers) OVER (PARTITION BY line, goal) AS share
FROM (
    SELECT line, goal, up_cluster_name, down_cluster_name,
        round(sum(passengers_count), 3) AS passengers
    FROM fact_stop_flow WHERE line_direction = 'ALL' AND timelaps = 'ALL' GROUP BY ALL
)
WHERE passengers > 0
QUALIFY flow_rank <= 10
