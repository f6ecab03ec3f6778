-- Saved statistics, unchanged.
SELECT run_id, word, para_count, total_count, sum_squares, mean, variance, saved_at FROM saved_stats
