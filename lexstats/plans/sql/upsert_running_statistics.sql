-- Merged saved statistics with the corpus word counts folded in by word.
WITH lines AS (
    SELECT line_id, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT line_id, para_no, lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')) AS clean FROM paragraphs
),
words AS (
    SELECT line_id, para_no, unnest(regexp_extract_all(clean, '[^ \t\n\r\f]+')) AS word FROM cleaned
),
tf AS (
    SELECT line_id, para_no, word, count(*)::BIGINT AS tf FROM words GROUP BY line_id, para_no, word
),
moments AS (
    SELECT word, count(*)::BIGINT AS para_count, sum(tf)::BIGINT AS total_count,
           sum(tf * tf)::BIGINT AS sum_squares
    FROM tf GROUP BY word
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
             sum(sum_squares)::BIGINT AS sum_squares FROM (SELECT word, para_count, total_count, sum_squares FROM moments UNION ALL SELECT word, para_count, total_count, sum_squares FROM saved_valid) GROUP BY word)
