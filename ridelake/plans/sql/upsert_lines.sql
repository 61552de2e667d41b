-- uses: extract_lines
WITH versions AS (
    SELECT *
    FROM (SELECT *, false AS fresh FROM transit_lines UNION ALL SELECT *, true FROM extract_lines)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fresh
        ORDER BY gtfsid DESC, shortname DESC, longname DESC, color DESC, textcolor DESC, mode DESC,
            type DESC
    ) = 1
)
SELECT * EXCLUDE (fresh),
    CASE WHEN NOT fresh THEN 'kept'
        WHEN count(*) OVER (PARTITION BY id) = 1 THEN 'inserted'
        WHEN count(*) OVER (
            PARTITION BY id, gtfsid, shortname, longname, color, textcolor, mode, type
        ) = 2 THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM versions
QUALIFY fresh = max(fresh) OVER (PARTITION BY id)
