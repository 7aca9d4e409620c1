"""Independent DuckDB SQL reference implementations of selected corpus queries, over views named after the tables.

These queries use brute-force all-pairs comparisons, so they are only suitable for small tables.
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), wordings AS (
    SELECT DISTINCT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingle_sets AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS wording,
        list_distinct([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM wordings WHERE len(words) > 0
), shingles AS (
    SELECT is_item, id, wording, len(own) AS size, unnest(own) AS shingle FROM shingle_sets
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*)::INT AS shared_shingles, item.size::INT AS item_shingles,
    count(*) / item.size AS containment
FROM shingles AS doc JOIN shingles AS item USING (shingle)
WHERE item.is_item AND NOT doc.is_item
GROUP BY doc.wording, doc.id, item.wording, item.id, item.size
HAVING 5 * count(*) >= 4 * item.size
"""

COSINE_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM vectors
    WHERE list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM usable AS a JOIN usable AS b ON len(a.vector) = len(b.vector)
    WHERE a.node != b.node AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT node, vec_id FROM vectors UNION SELECT other, vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors
JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN (SELECT node, count(*) AS n_links FROM links GROUP BY node) USING (node)
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS response_id FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || bits[n : n + 4])::INT + 1, 1) FOR n IN range(1, 161, 5)],
        ''
    ) AS payload_digest,
    IF(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', response_id, NULL) AS refers_to, NULL::VARCHAR AS damage
FROM compared
"""
