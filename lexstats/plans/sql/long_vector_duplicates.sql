-- Smallest id among the count vectors equal to each.
SELECT vec_id, min(vec_id) OVER (PARTITION BY vec) AS first_equal_id FROM count_vectors WHERE vec IS NOT NULL
