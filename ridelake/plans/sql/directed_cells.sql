-- Every cell of the one-direction matrices by stop positions, with its row's on-board counts.
-- uses: sheet_bodies
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY path, sheet ORDER BY row_idx)::INT AS from_position,
        [if(cell SIMILAR TO '\d+(\.\d+)?', cell::DOUBLE, 0) FOR cell IN cells] AS counts
    FROM (
        SELECT DISTINCT * EXCLUDE (list_position) FROM sheet_bodies
        WHERE typology = 'MD' AND line_direction != 'ALL'
    )
)
SELECT path, sheet, label, from_position, generate_subscripts(places, 1)::INT AS to_position,
    unnest([coalesce(counts[place], 0) FOR place IN places]) AS passengers,
    coalesce(counts[list_position(titles, 'Montées')], 0) AS counted_on,
    coalesce(counts[list_position(titles, 'Descentes')], 0) AS counted_off
FROM numbered
WHERE from_position <= len(places)
