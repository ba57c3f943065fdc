WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IN (
        SELECT vec_id FROM (SELECT vec_id, unnest(embedding) AS x FROM embeddings)
        GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false)) AND bool_or(x <> 0)
    )
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = target
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
