-- Saved counts packed as integer vectors.
SELECT run_id, word,
       CASE WHEN para_count IS NULL OR total_count IS NULL OR sum_squares IS NULL THEN NULL
            ELSE [para_count, total_count, sum_squares] END AS vec
FROM saved_stats
