-- Mean and variance recomputed from the counts of each usable saved row.
SELECT run_id, word, para_count, total_count, sum_squares,
       total_count::DOUBLE / para_count AS mean,
       sum_squares::DOUBLE / para_count - (total_count::DOUBLE / para_count) * (total_count::DOUBLE / para_count) AS variance
FROM saved_stats
WHERE para_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL AND para_count >= 1
