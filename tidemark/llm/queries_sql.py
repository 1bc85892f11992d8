"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
        regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT row, place, word,
        passage IN (SELECT passage FROM windows GROUP BY 1 HAVING count(passage) > 1) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated IS TRUE) OVER behind AS removed FROM judged
    WINDOW behind AS (PARTITION BY row ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row)
GROUP BY row, doc_id
"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""

FILTER_PERMUTATIONS_SQL = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, {_WORD}) AS words
    FROM documents
), judged AS (
    SELECT part,
        if(len(words) < 200, 'A', '')
            || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', '')
            || if(regexp_matches(content, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), steps AS (
    SELECT *, filter_order[step] AS "filter", contains(failed, filter_order[step]) AS fails,
        length(translate(left(filter_order, step - 1), failed, '')) < step - 1 AS gone
    FROM judged, orders, range(1, 6) AS places(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step, "filter",
    count(*) FILTER (NOT gone AND NOT fails) AS kept,
    count(*) FILTER (NOT gone AND fails) AS removed,
    count(*) FILTER (gone AND fails) AS redundant,
    count(*) FILTER (failed = "filter") AS unique_fails,
    count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
    count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, "filter"
"""
