-- Length and first three elements of each vector in weight_vectors.
SELECT vec_id, len(vec)::BIGINT AS n, vec[1] AS e0, vec[2] AS e1, vec[3] AS e2 FROM weight_vectors
