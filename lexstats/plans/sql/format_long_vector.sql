-- Count vectors as comma-separated integers.
SELECT vec_id, array_to_string(vec, ',') AS vec_text FROM count_vectors
