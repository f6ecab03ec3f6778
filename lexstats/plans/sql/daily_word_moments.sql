-- Word moments per UTC day of written_at (NULL day for unknown).
WITH lines AS (
    SELECT line_id, day, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM (SELECT line_id, CAST(timezone('UTC', written_at) AS DATE) AS day, text FROM corpus_lines) WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, day, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, day, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT line_id, day, para_no, lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')) AS clean FROM paragraphs
),
words AS (
    SELECT line_id, day, para_no, unnest(regexp_extract_all(clean, '[^ \t\n\r\f]+')) AS word FROM cleaned
),
tf AS (
    SELECT line_id, day, para_no, word, count(*)::BIGINT AS tf FROM words GROUP BY line_id, day, para_no, word
),
moments AS (
    SELECT day, word, count(*)::BIGINT AS para_count, sum(tf)::BIGINT AS total_count,
           sum(tf * tf)::BIGINT AS sum_squares
    FROM tf GROUP BY day, word
)
SELECT day, word, para_count, total_count, sum_squares FROM moments
