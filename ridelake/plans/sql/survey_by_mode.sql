-- uses: sheet_cells
SELECT label AS cluster_name, title AS target_mode, passengers_count, 'down' AS up_down,
    line_direction, timelaps, goal, line
FROM sheet_cells WHERE typology IN ('MMOD', 'DMOD')
