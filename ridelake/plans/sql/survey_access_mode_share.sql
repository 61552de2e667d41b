-- uses: sheet_cells
SELECT *, passengers / nullif(sum(passengers) OVER (PARTITION BY line, up_down), 0) AS share
FROM (
    SELECT line, if(typology = 'MMOD', 'up', 'down') AS up_down, title AS target_mode,
        sum(coalesce(passengers_count, 0)) AS passengers,
        count(DISTINCT label) FILTER (passengers_count > 0) AS cluster_count
    FROM sheet_cells
    WHERE typology IN ('MMOD', 'DMOD') AND (line_direction, timelaps, goal) = ('ALL', 'ALL', 'ALL')
    GROUP BY ALL
)
