"""DuckDB reference implementations of the queries expressible in plain SQL, used to cross-check results."""

from string import ascii_lowercase, ascii_uppercase

from tickloom.llm.texts import WORD_PATTERN

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

JACCARD_JOIN = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_FOLDED}, '{WORD_PATTERN}') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 4], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM texts),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id
FROM sets
"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i : i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)]) AS passage
    FROM texts),
starts AS (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM places),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
