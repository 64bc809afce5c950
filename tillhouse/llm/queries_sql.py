"""Unoptimized DuckDB SQL reference implementations of the exact corpus queries."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM (shingles JOIN sizes USING (doc_id)) own JOIN (shingles JOIN sizes USING (doc_id)) other USING (shingle)
    WHERE own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (own.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, n_shingles,
       (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

DEDUPLICATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(20)) AS place, true AS is_removed FROM repeated
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
