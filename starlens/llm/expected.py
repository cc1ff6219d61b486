"""DuckDB reference SQL that defines some queries' expected output independently of the Spark code.

Each query reads views named after the tables and covers the columns that can be computed in SQL.
"""

BEST_MATCHING_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
"""

EDITED_TEXTS_SQL = """
SELECT doc_id, n_chars,
    sha256(left(own, n_chars - n_chars // 2) || left(following, n_chars // 2)) AS edited_sha256
FROM (
    SELECT *, length(own) AS n_chars, coalesce(lead(own) OVER w, first(own) OVER w) AS following
    FROM (SELECT doc_id, coalesce(text, '') AS own FROM documents)
    WINDOW w AS (ORDER BY doc_id)
)
"""

BASE_LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, [place FOR place IN [
        {'word': i - 1, 'label': CASE
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END}
        FOR word, i IN words IF word IN ('cc', 'general', 'all')
    ] IF place.label IS NOT NULL] AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base,
    places[1].word AS first_word, places[-1].word AS last_word,
    array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ',') AS base_labels
FROM found
"""
