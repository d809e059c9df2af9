"""Brute-force reference implementations of the jobs in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 3, sign(len(w))) + 1)
    ]) AS shingles FROM words),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reach JOIN links ON other = a),
firsts AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN firsts USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_TOKENS_SQL} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 13) AS size, unnest([
        array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 12, 1) + 1)
    ]) AS phrase FROM items WHERE len(w) > 0),
words AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS w FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - size + 2)) AS first, unnest([
        array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)
    ]) AS phrase FROM words, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN totals USING (doc_id)
"""

COMMON_LICENSE_NAMES = f"""
WITH words AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS w FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest([
        CASE WHEN w[i:i + 1] = ['mit', 'license'] THEN 'mit'
             WHEN w[i:i + 1] = ['apache', 'license'] THEN 'apache'
             WHEN w[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR i IN range(1, len(w) + 1)
    ]) AS label FROM words WHERE list_contains(w, 'license')),
totals AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM words LEFT JOIN totals USING (doc_id)
"""


def build_unigram_scores_sql(holdout_ids: list[int]) -> str:
    """Build SQL scoring all documents with an add-one unigram model fit on non-holdout rows."""
    return f"""
WITH tokens AS (
    SELECT doc_id, list_contains({holdout_ids}::BIGINT[], doc_id) AS held_out,
           unnest(list_append({_WHITESPACE_TOKENS_SQL}, ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
