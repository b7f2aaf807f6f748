WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable AS a
    JOIN usable AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE
        WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98
    END
),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON reached.other_id = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
