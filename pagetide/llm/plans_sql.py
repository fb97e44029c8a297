"""Brute-force DuckDB reference queries for the results that can be expressed in SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
"""

WORDS_LEFT_AFTER_SUBSTRING_DEDUP = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (
    SELECT doc_id, place, true AS repeated
    FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
),
kept AS (
    SELECT doc_id, place, word
    FROM places LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
),
rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM words LEFT JOIN rest USING (doc_id)
"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM places WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeats, range(3) AS steps(step) GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
