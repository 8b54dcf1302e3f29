WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS node, b.vec_id AS peer FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION
    SELECT vec_id, peer FROM reachable JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       min(node) AS component_id, min(node) = vec_id AS kept
FROM reachable
GROUP BY vec_id
