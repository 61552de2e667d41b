-- uses: sheet_bodies
SELECT path, typology, label, titles[place] AS title,
    CASE WHEN cells[place] IS NULL THEN 0
        WHEN cells[place] SIMILAR TO '-?\d+(\.\d+)?' THEN cells[place]::DOUBLE
    END AS passengers_count,
    line_direction, timelaps, goal, line
FROM (SELECT *, unnest(places) AS place FROM sheet_bodies WHERE NOT contains(label, 'Total'))
