-- Each contents entry with its levels, its layout and what its header holds.
WITH codes AS (
    SELECT path, row_idx AS list_position, cells[1] AS sheet, string_split(cells[1], '-') AS tokens,
        if(len(tokens) = 3, tokens[3], NULL) AS third,
        MAP {
            'PpetitM': '02H00-06H45', 'PPM': '06H45-08H45', 'Pcm': '08H45-11H30',
            'PPMidi': '11H30-13H30', 'Pcam': '13H30-15H30', 'PPS': '15H30-18H30',
            'Pfj': '18H30-21H00', 'Pnuit': '21H00-02H00'
        } AS bands,
        MAP {
            'MOTIFOD1': 'Domicile --> Travail',
            'MOTIFOD2': 'Domicile --> Ecole|Collège|Lycée',
            'MOTIFOD3': 'Domicile --> Université|Fac',
            'MOTIFOD4': 'Domicile --> Achats|Courses',
            'MOTIFOD5': 'Domicile --> Loisirs|Visites',
            'MOTIFOD6': 'Domicile --> Démarches Administrative|Medecin',
            'MOTIFOD7': 'Domicile --> Autres Motifs',
            'MOTIFOD8': 'Autres Motifs'
        } AS purposes
    FROM survey_sheet_rows r WHERE r.sheet = 'SOMMAIRE' AND cells[1] IS NOT NULL
), layouts AS (
    SELECT path, list_position, sheet, string_split(string_split(path, '/')[-1], '.')[1] AS line,
        tokens[1] AS typology, if(tokens[2] IN ('S1', 'S2'), tokens[2], 'ALL') AS line_direction,
        coalesce(bands[third], bands[tokens[2]], 'ALL') AS timelaps,
        coalesce(purposes[third], purposes[tokens[2]], 'ALL') AS goal,
        if(typology = 'MD', 6, 4) AS header_row,
        CASE WHEN typology = 'MD' THEN ['Matrice montée / descente']
            WHEN typology = 'MLIG' THEN ['Montée par ligne amont', 'Montée par ligne aval']
            WHEN typology = 'DLIG' THEN ['Descente par ligne amont', 'Descente par ligne aval']
            WHEN typology IN ('MMOD', 'DMOD') THEN ['Montée par mode amont', 'Descente par mode aval']
        END AS label_titles,
        CASE WHEN typology != 'MD' THEN ['Total général'] WHEN line_direction = 'ALL' THEN ['Total']
            ELSE ['Montées', 'Descentes', 'Charge']
        END AS margins
    FROM codes
)
SELECT l.*, h.cells AS titles,
    list_min([list_position(h.cells, title) FOR title IN label_titles]) AS label_at
FROM layouts l
LEFT JOIN survey_sheet_rows h ON h.path = l.path AND h.sheet = l.sheet AND h.row_idx = header_row
