-- Corpus word counts added to the merged earlier output lines, by word.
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
parsed AS (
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
)
SELECT word, para_count, total_count, sum_squares,
       total_count::DOUBLE / para_count AS mean,
       sum_squares::DOUBLE / para_count - (total_count::DOUBLE / para_count) * (total_count::DOUBLE / para_count) AS variance
FROM (SELECT word, sum(para_count)::BIGINT AS para_count, sum(total_count)::BIGINT AS total_count,
             sum(sum_squares)::BIGINT AS sum_squares FROM (SELECT word, para_count, total_count, sum_squares FROM moments UNION ALL SELECT word, para_count, total_count, sum_squares FROM lines_valid) GROUP BY word)
