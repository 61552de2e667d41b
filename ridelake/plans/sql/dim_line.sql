SELECT gtfsid AS line_id, shortname AS short_name, longname AS long_name, color AS line_color,
    textcolor AS text_color, mode AS transport_mode, type AS transport_type,
    coalesce(MAP {'FLEXO': 20, 'PROXIMO': 40, 'TRAM': 200, 'SCOL': 60, 'C38_AUTRE': 60}[type], 0)
        AS transport_capacity,
    left(id, 3) AS reseau_code,
    coalesce(MAP {
        'SEM': 'SEMITAG', 'SNC': 'SNCF', 'GSV': 'GRESIVAUDAN', 'C38': 'TRANSISERE',
        'TPV': 'TRANSPORT PAYS VOIRONNAIS', 'BUL': 'TELEPHERIQUE BASTILLE',
        'FUN': 'FUNICULAIRE DU TOUVET', 'MCO': 'MCO'
    }[reseau_code], 'AUTRE') AS reseau_name
FROM transit_lines
