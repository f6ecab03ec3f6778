-- Words whose merged per-corpus moments differ from whole-corpus moments.
WITH lines AS (
    SELECT line_id, corpus, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, corpus, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, corpus, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT line_id, corpus, para_no, lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')) AS clean FROM paragraphs
),
words AS (
    SELECT line_id, corpus, para_no, unnest(regexp_extract_all(clean, '[^ \t\n\r\f]+')) AS word FROM cleaned
),
tf AS (
    SELECT line_id, corpus, para_no, word, count(*)::BIGINT AS tf FROM words GROUP BY line_id, corpus, para_no, word
),
partial AS (
    SELECT corpus, word, count(*) AS para_count, sum(tf) AS total_count, sum(tf * tf) AS sum_squares
    FROM tf GROUP BY corpus, word
),
merged AS (
    SELECT word, sum(para_count)::BIGINT AS para_count, sum(total_count)::BIGINT AS total_count,
           sum(sum_squares)::BIGINT AS sum_squares FROM partial GROUP BY word
),
whole AS (
    SELECT word, count(*)::BIGINT AS para_count, sum(tf)::BIGINT AS total_count, sum(tf * tf)::BIGINT AS sum_squares
    FROM tf GROUP BY word
)
SELECT coalesce(m.word, w.word) AS word,
       m.para_count AS merged_para_count, m.total_count AS merged_total_count, m.sum_squares AS merged_sum_squares,
       w.para_count AS whole_para_count, w.total_count AS whole_total_count, w.sum_squares AS whole_sum_squares
FROM merged m FULL OUTER JOIN whole w ON m.word = w.word
WHERE m.para_count IS DISTINCT FROM w.para_count
   OR m.total_count IS DISTINCT FROM w.total_count
   OR m.sum_squares IS DISTINCT FROM w.sum_squares
