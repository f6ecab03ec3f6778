-- Smallest id among the weight vectors equal to each under IEEE comparison.
WITH v AS (
    SELECT vec_id, vec, list_bool_or(list_transform(vec, lambda x: isnan(x))) AS has_nan FROM weight_vectors WHERE vec IS NOT NULL
)
SELECT vec_id, vec_id AS first_equal_id FROM v WHERE coalesce(has_nan, false)
UNION ALL
SELECT vec_id, min(vec_id) OVER (PARTITION BY list_transform(vec, lambda x: CASE WHEN x = 0 THEN 0.0::DOUBLE ELSE x END)) AS first_equal_id
FROM v WHERE NOT coalesce(has_nan, false)
