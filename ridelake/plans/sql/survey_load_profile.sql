-- uses: directed_cells
SELECT *,
    row_number() OVER (PARTITION BY path, sheet ORDER BY on_board DESC, stop_position) = 1 AS is_peak
FROM (
    SELECT path, sheet, k AS stop_position, cluster_name,
        round(sum(if(from_position = k AND to_position > k, passengers, 0)), 3) AS boardings,
        round(sum(if(from_position < k AND to_position = k, passengers, 0)), 3) AS alightings,
        round(sum(if(from_position <= k AND to_position > k, passengers, 0)), 3) AS on_board
    FROM (SELECT DISTINCT path, sheet, from_position AS k, label AS cluster_name FROM directed_cells)
    JOIN directed_cells USING (path, sheet)
    GROUP BY ALL
)
