"""DuckDB SQL equivalents of some `queries` jobs on `documents`, comparing values, not hashes."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS triple
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
    GROUP BY doc_id),
plain_lines AS (
    SELECT doc_id, source, first_copy,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS plain
    FROM (SELECT doc_id, source, first_copy, unnest(lines) AS line
          FROM (SELECT *, min(doc_id) OVER (PARTITION BY body) AS first_copy FROM texts))),
counted AS (
    SELECT *, count(DISTINCT first_copy) OVER (PARTITION BY source, plain) AS n_with,
           count(DISTINCT first_copy) OVER (PARTITION BY source) AS n_all
    FROM plain_lines),
lost AS (
    SELECT doc_id, count(*) AS n_lines, sum(len(plain))::BIGINT AS n_lost
    FROM counted WHERE n_with > 5 AND 100 * n_with > n_all GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(n_lines, 0) AS n_boilerplate_lines, coalesce(n_lost, 0) AS n_boilerplate_words,
           coalesce(n_words - n_lost < 20 OR 100 * (n_words - n_lost) < 30 * n_words, false)
               AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lost USING (doc_id))
SELECT * EXCLUDE (n_boilerplate_lines, n_boilerplate_words, depleted),
       NOT (base_failed OR depleted) AS kept, n_boilerplate_lines, n_boilerplate_words, depleted
FROM measured
"""

REPEATED_WINDOWS = f"""
WITH
words AS (
    SELECT doc_id, generate_subscripts(found, 1) AS place, unnest(found) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS found FROM documents)),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
