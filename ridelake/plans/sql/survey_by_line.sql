-- uses: sheet_cells
SELECT label AS cluster_name, title AS target_line, passengers_count,
    if(typology = 'MLIG', 'up', 'down') AS up_down, line_direction, timelaps, goal, line
FROM sheet_cells WHERE typology IN ('MLIG', 'DLIG')
