-- uses: sheet_bodies
SELECT DISTINCT path, sheet, row_idx, label AS cluster_name,
    coalesce(list_sum(list_select(numbers, places)), 0) AS cell_sum,
    numbers[list_position(titles, margins[1])] AS printed_total
FROM (
    SELECT *, [if(cell SIMILAR TO '-?\d+(\.\d+)?', cell::DOUBLE, NULL) FOR cell IN cells] AS numbers
    FROM sheet_bodies WHERE len(margins) = 1 AND NOT contains(label, 'Total')
)
WHERE printed_total IS NULL OR round(abs(printed_total - cell_sum), 3) > 0.5
