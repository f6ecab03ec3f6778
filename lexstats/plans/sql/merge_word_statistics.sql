-- Saved statistics and earlier output lines merged by word.
WITH parsed AS (
    SELECT run_id, part_file, line, strpos(line, chr(9)) AS tab,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS word,
           string_split(substr(line, strpos(line, chr(9)) + 1), ',') AS f
    FROM stat_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS para_count,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS total_count,
           CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS sum_squares,
           CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS mean,
           CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS variance
    FROM parsed
),
checked AS (
    SELECT *,
           CASE WHEN tab = 0 THEN 'no_tab'
                WHEN tab = 1 THEN 'empty_word'
                WHEN len(f) <> 5 THEN 'field_count'
                WHEN para_count IS NULL OR total_count IS NULL OR sum_squares IS NULL OR mean IS NULL OR variance IS NULL THEN 'not_number'
                WHEN NOT (para_count >= 1 AND para_count <= total_count AND total_count <= sum_squares) THEN 'bad_counts'
           END AS reason
    FROM typed
),
lines_valid AS (
    SELECT DISTINCT run_id, word, para_count, total_count, sum_squares FROM checked WHERE reason IS NULL
),
saved_valid AS (
    SELECT DISTINCT run_id, word, para_count, total_count, sum_squares FROM saved_stats
    WHERE para_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
      AND para_count >= 1 AND para_count <= total_count AND total_count <= sum_squares
)
SELECT word, para_count, total_count, sum_squares,
       total_count::DOUBLE / para_count AS mean,
       sum_squares::DOUBLE / para_count - (total_count::DOUBLE / para_count) * (total_count::DOUBLE / para_count) AS variance
FROM (SELECT word, sum(para_count)::BIGINT AS para_count, sum(total_count)::BIGINT AS total_count,
             sum(sum_squares)::BIGINT AS sum_squares FROM (SELECT * FROM saved_valid UNION ALL SELECT * FROM lines_valid) GROUP BY word)
