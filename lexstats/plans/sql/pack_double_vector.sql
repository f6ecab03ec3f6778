-- Saved mean and variance packed as double vectors.
SELECT run_id, word,
       CASE WHEN mean IS NULL OR variance IS NULL THEN NULL ELSE [mean, variance] END AS vec
FROM saved_stats
