-- Saved statistics rows unfit for merging, with the reason.
SELECT *, CASE WHEN para_count IS NULL OR total_count IS NULL OR sum_squares IS NULL THEN 'null_count' ELSE 'bad_counts' END AS reason
FROM saved_stats
WHERE para_count IS NULL OR total_count IS NULL OR sum_squares IS NULL
   OR NOT (para_count >= 1 AND para_count <= total_count AND total_count <= sum_squares)
