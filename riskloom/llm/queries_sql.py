"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_LINES = r"""
all_lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
lines AS (SELECT *, lower(trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')) AS form FROM all_lines)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS (
    SELECT x, y FROM shared JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, y FROM reach JOIN links ON other = x)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

QUALITY_VERDICTS = f"""
WITH {_LINES},
words AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format(text="text")} AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i, unnest([w[j:j + 2] FOR j IN range(1, len(w) - 1)]) AS run
    FROM words
),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n_repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step) GROUP BY ALL
),
copies AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines FROM lines WHERE form != '' GROUP BY ALL),
hosts AS (SELECT source, count(*) AS on_host FROM documents GROUP BY ALL),
spread AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, regexp_replace(form, '[0-9]+', '0', 'g')) AS n
    FROM lines JOIN hosts USING (source) WHERE form != ''
),
losses AS (
    SELECT doc_id, count_if(goes) AS lost_lines, sum(length(line)) FILTER (goes) AS lost, sum(length(line)) AS chars
    FROM (SELECT *, n > 10 OR (n >= 4 AND 2 * n > on_host) AS goes FROM spread) GROUP BY ALL
),
counts AS (
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(lost_lines, 0)::BIGINT AS n_template_lines,
        coalesce(lost, 0)::BIGINT AS template_chars, coalesce(2 * lost > chars OR chars - lost < 100, false) AS depleted
    FROM words LEFT JOIN copies USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT base_failed AND NOT depleted AS kept,
    n_template_lines, template_chars, depleted
FROM counts"""

BOILERPLATE_LINES = f"""
WITH {_LINES},
marked AS (SELECT *, form != '' AND count(DISTINCT source) OVER (PARTITION BY form) >= 10 AS goes FROM lines)
SELECT doc_id, count(*) FILTER (form != '') AS n_lines, count(*) FILTER (goes) AS n_removed,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), ''), NULL) AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
