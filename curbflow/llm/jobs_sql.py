"""Brute-force DuckDB queries for the SQL-expressible parts of the corpus jobs, over views named after the tables."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""

DOCUMENT_COMPONENTS_SQL = f"""
WITH RECURSIVE
    texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    sets AS (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS start FROM texts WHERE len(words) > 0)),
    sizes AS (SELECT doc_id, count(*) AS size FROM sets GROUP BY ALL),
    overlap AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM sets a JOIN sets b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached),
    components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)
"""

# DuckDB has no CRC-32, so this query requires a folds view that maps each doc_id to its held_out flag.
UNIGRAM_SCORES_SQL = f"""
WITH
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
