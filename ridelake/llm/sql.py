"""DuckDB reference queries for some of the jobs. Tests compare both results on the same input tables."""

EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM spaced
"""

# The columns of ``quality_verdicts`` that do not depend on the trained model.
BASE_STATISTICS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS place,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT place, n, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
    WINDOW ahead AS (PARTITION BY place ORDER BY n ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT place, n FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1
), covered AS (
    SELECT place, count(DISTINCT n) AS words
    FROM (SELECT place, unnest(range(n, n + 8)) AS n FROM repeated)
    GROUP BY place
)
SELECT
    doc_id,
    len(split.words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (place)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, if(total = 1, word, word || ' ' || lead(word) OVER in_text) AS shingle
    FROM (
        SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS n
        FROM split
    )
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY n)
    QUALIFY shingle IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM overlap JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 80 * (one.n + other.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON target = a
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
