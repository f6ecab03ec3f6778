-- Saved statistics validated, de-duplicated and merged by word.
WITH saved_valid AS (
    SELECT DISTINCT run_id, word, para_count, total_count, sum_squares FROM saved_stats
    WHERE para_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
      AND para_count >= 1 AND para_count <= total_count AND total_count <= sum_squares
)
SELECT word, para_count, total_count, sum_squares,
       total_count::DOUBLE / para_count AS mean,
       sum_squares::DOUBLE / para_count - (total_count::DOUBLE / para_count) * (total_count::DOUBLE / para_count) AS variance
FROM (SELECT word, sum(para_count)::BIGINT AS para_count, sum(total_count)::BIGINT AS total_count,
             sum(sum_squares)::BIGINT AS sum_squares FROM saved_valid GROUP BY word)
