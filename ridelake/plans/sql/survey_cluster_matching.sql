-- DuckDB counts edits in bytes, so each pair of names is first respelt in a one-byte alphabet.
-- uses: survey_od
WITH names AS (
    SELECT line, up_cluster_name AS survey_name FROM survey_od
    UNION SELECT line, down_cluster_name FROM survey_od
), spellings AS (
    SELECT line, survey_name, c.code, string_split(upper(trim(survey_name, ' ')), '') AS typed,
        string_split(upper(trim(c.name, ' ')), '') AS official
    FROM names JOIN transit_lines l ON shortname = line JOIN line_clusters c ON c.line_id = l.id
    WHERE c.code IS NOT NULL AND c.name IS NOT NULL
), distances AS (
    SELECT line, survey_name, code AS cluster_code,
        levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN typed], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN official], '')
        )::INT AS edit_distance
    FROM (SELECT *, list_distinct(typed || official) AS alphabet FROM spellings)
)
SELECT * FROM names LEFT JOIN (FROM distances WHERE edit_distance <= 3) USING (line, survey_name)
QUALIFY row_number() OVER (PARTITION BY line, survey_name ORDER BY edit_distance, cluster_code) = 1
