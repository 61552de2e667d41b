-- uses: listed_sheets
SELECT path, list_position, sheet, line, typology, line_direction, timelaps, goal,
    CASE WHEN label_titles IS NULL THEN 'skipped'
        WHEN titles IS NULL THEN 'no_header'
        WHEN label_at IS NULL THEN 'no_label_column'
        WHEN NOT list_has_all(titles, margins) THEN 'no_margin'
        WHEN EXISTS (
            FROM survey_sheet_rows r
            WHERE r.path = l.path AND r.sheet = l.sheet AND r.row_idx > l.header_row
                AND r.cells[l.label_at] IS NULL
        ) THEN 'blank_label'
        ELSE 'ok'
    END AS status
FROM listed_sheets l
