-- The rows below the header of each sound listing, with the places of its value columns.
-- uses: listed_sheets, survey_sheet_catalog
SELECT l.*, row_idx, cells, cells[label_at] AS label,
    [place FOR place IN generate_series(1, len(titles))
        IF place != label_at AND titles[place] IS NOT NULL
            AND NOT list_contains(margins, titles[place])] AS places
FROM listed_sheets l
SEMI JOIN (FROM survey_sheet_catalog WHERE status = 'ok') USING (path, list_position)
JOIN survey_sheet_rows USING (path, sheet)
WHERE row_idx > header_row
