WITH scores AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS score, list_max(embedding)::DOUBLE AS peak,
           (generate_subscripts(embedding, 1) - 1)::INTEGER AS class_index
    FROM embeddings
)
SELECT vec_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, class_index)::INTEGER AS position,
       class_index,
       exp(score - peak) / sum(exp(score - peak)) OVER (PARTITION BY vec_id) AS probability
FROM scores
WHERE vec_id NOT IN (SELECT vec_id FROM scores WHERE isfinite(score) IS NOT TRUE)
QUALIFY position <= 5
