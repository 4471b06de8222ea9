"""DuckDB reference implementations of the queries expressible in SQL, written for readability rather than scale."""

_COMPONENTS_CTE = """
reachable(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON reachable.other = links.node
),
components AS (SELECT node, min(other) AS component_id FROM reachable GROUP BY node)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.node <> b.node
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_COMPONENTS_CTE}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE links.node = components.node) AS n_links,
       component_id, node = component_id AS kept
FROM components
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS node, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT node, list_distinct([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)
    ]) AS shingles
    FROM nodes
),
entries AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.node, b.node AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT node AS doc_id, len(shingles) AS n_shingles, component_id FROM sets JOIN components USING (node)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.start, found.start + found.width)) AS position
    FROM windows found JOIN windows item USING (phrase)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL
),
totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""
