-- Each saved run's words beside the last earlier run that had them.
WITH valid AS (
    SELECT * FROM saved_stats
    WHERE para_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
      AND para_count >= 1 AND para_count <= total_count AND total_count <= sum_squares
),
runs AS (
    SELECT run_id, row_number() OVER (ORDER BY min(saved_at), run_id) AS run_no FROM valid GROUP BY run_id
),
words AS (
    SELECT run_id, word, sum(total_count)::BIGINT AS total_count
    FROM (SELECT DISTINCT run_id, word, para_count, total_count, sum_squares FROM valid) GROUP BY run_id, word
),
shares AS (
    SELECT run_id, run_no, word, total_count, total_count::DOUBLE / (sum(total_count) OVER (PARTITION BY run_id))::DOUBLE AS share
    FROM words JOIN runs USING (run_id)
)
SELECT now.run_id, now.word, now.total_count, now.share, old.run_id AS previous_run_id, old.share AS previous_share,
       now.run_no - old.run_no - 1 AS skipped_runs, now.share / old.share AS change
FROM shares AS now LEFT JOIN LATERAL (
    SELECT * FROM shares AS o WHERE o.word = now.word AND o.run_no < now.run_no ORDER BY o.run_no DESC LIMIT 1
) AS old ON true
