"""DuckDB SQL implementations of the similarity jobs, using brute-force pairwise comparison."""

# Connected components: the minimum id reachable from each id in symmetric `links (id, other)`.
_COMPONENTS = """
reachable (id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.id, reachable.other FROM links JOIN reachable ON links.other = reachable.id
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
usable AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_COMPONENTS}
SELECT
    vec_id,
    coalesce(n_links, 0) AS n_links,
    coalesce(components.component_id, vec_id) AS component_id,
    coalesce(components.component_id, vec_id) = vec_id AS kept
FROM embeddings
LEFT JOIN degrees ON degrees.id = vec_id
LEFT JOIN components ON components.id = vec_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, sign(len(words)))),
        lambda n: concat_ws(' ', words[n + 1], words[n + 2], words[n + 3]))) AS shingles
    FROM worded
),
postings AS (SELECT doc_id AS id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.id, b.id AS other FROM postings a JOIN postings b USING (shingle)
    WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
{_COMPONENTS}
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    coalesce(component_id, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM sets
LEFT JOIN degrees ON degrees.id = doc_id
LEFT JOIN components ON components.id = doc_id
"""
