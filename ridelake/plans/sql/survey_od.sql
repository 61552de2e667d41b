-- uses: sheet_cells
SELECT label AS up_cluster_name, title AS down_cluster_name, * EXCLUDE (path, typology, label, title)
FROM sheet_cells WHERE typology = 'MD' AND label != title
