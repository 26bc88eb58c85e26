-- Each vector's links and component at a cosine of 0.98 within its label, by comparing all pairs.
WITH RECURSIVE usable_vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
), similar_vectors AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable_vectors a JOIN usable_vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reachable_vectors(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reachable_vectors JOIN similar_vectors ON a = other
)
SELECT vec_id, (SELECT count(*) FROM similar_vectors WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable_vectors
GROUP BY vec_id
