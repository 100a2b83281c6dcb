"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
repeats AS (
    SELECT *, place + 20 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS starts_repeat
    FROM windows
),
judged AS (
    SELECT doc_id, place, word, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_NEAREST_CENTROIDS = """members_{at} AS MATERIALIZED (
    SELECT vec_id, vector, cluster, list_sum(
        [(x - centroid[axis]) * (x - centroid[axis]) FOR x, axis IN vector]
    )::BIGINT AS distance
    FROM vectors, centroids_{at}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_MOVED_CENTROIDS = """means_{at} AS (
    SELECT cluster, axis, ((total - (total % n + n) % n) // n)::BIGINT AS mean
    FROM (
        SELECT cluster, axis, sum(vector[axis]) AS total, count(*) AS n
        FROM members_{at}, generate_series(1, 64) axes(axis) GROUP BY ALL
    )
),
centroids_{after} AS MATERIALIZED (
    SELECT cluster, list(mean ORDER BY axis) AS centroid FROM means_{at} GROUP BY cluster
    UNION ALL SELECT * FROM centroids_{at} ANTI JOIN members_{at} USING (cluster)
)"""

_LLOYD_ROUNDS = "".join(
    f"{_NEAREST_CENTROIDS},\n{_MOVED_CENTROIDS},\n".format(at=i, after=i + 1)
    for i in range(10)
)

VECTOR_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [TRY_CAST(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('3:' || vec_id))::INT - 1 AS cluster,
        vector AS centroid
    FROM vectors
    QUALIFY cluster < 8
),
{_LLOYD_ROUNDS}{_NEAREST_CENTROIDS.format(at=10)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_10 JOIN centroids_10 USING (cluster)
"""

_LEAF = """sha256(array_to_string([coalesce(strlen(field) || ':' || field, '-')
    FOR field IN [doc_id::VARCHAR, source, lang, n_chars::VARCHAR, text]], ''))"""

_PARENTS = """[sha256(array_to_string(list_slice(nodes, start, start + 2), ''))
    FOR start IN generate_series(1, len(nodes), 3)]"""


def build_proofs_sql(copy: str) -> str:
    """Build a query that verifies the ``copy`` table against the Merkle trees of ``documents``.

    Each proof step concatenates a group of sibling hashes, with ``*`` in place of the current node.
    """
    return f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, {_LEAF} AS leaf,
        dense_rank() OVER (ORDER BY encode(source) NULLS FIRST) - 1 AS tree,
        row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS place
    FROM documents
),
row_levels(tree, reach, nodes) AS (
    SELECT tree, 1::BIGINT, list(leaf ORDER BY place) FROM leaves GROUP BY tree
    UNION ALL SELECT tree, 3 * reach, {_PARENTS} FROM row_levels WHERE len(nodes) > 1
),
subroots AS (SELECT tree, nodes[1] AS subroot FROM row_levels WHERE len(nodes) = 1),
group_levels(reach, nodes) AS (
    SELECT 1::BIGINT, list(subroot ORDER BY tree) FROM subroots
    UNION ALL SELECT 3 * reach, {_PARENTS} FROM group_levels WHERE len(nodes) > 1
),
ancestors AS (
    SELECT doc_id, 1 AS forest, reach, nodes, place // reach AS own
    FROM leaves JOIN row_levels USING (tree)
    UNION ALL SELECT doc_id, 2, reach, nodes, tree // reach FROM leaves, group_levels
),
runs AS (
    SELECT doc_id, forest, reach, own % 3 + 1 AS seat,
        list_slice(nodes, own - own % 3 + 1, own - own % 3 + 3) AS run
    FROM ancestors WHERE len(nodes) > 1
),
proofs AS (
    SELECT doc_id, list(
        array_to_string([if(each_seat = seat, '*', node) FOR node, each_seat IN run], '')
        ORDER BY forest, reach
    ) AS steps
    FROM runs GROUP BY doc_id
),
presented AS (SELECT doc_id, {_LEAF} AS presented_leaf FROM {copy}),
folded AS (
    SELECT doc_id, leaf, subroot, (SELECT nodes[1] FROM group_levels WHERE len(nodes) = 1) AS root,
        sha256(replace(coalesce(array_to_string(steps, ''), ''), '*', '')) AS proof_sha256,
        list_reduce(
            list_prepend(presented_leaf, steps),
            lambda node, step: sha256(replace(step, '*', node))
        ) AS folded_root
    FROM leaves JOIN subroots USING (tree) JOIN presented USING (doc_id)
        LEFT JOIN proofs USING (doc_id)
)
SELECT *, folded_root = root AS verified FROM folded
"""


DOCUMENT_PROOFS = build_proofs_sql("documents")
