-- Paragraphs per power-of-two size bucket, with their tokens and the largest size in the bucket.
WITH lines AS (
    SELECT line_id, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
),
sizes AS (
    SELECT len(regexp_extract_all(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), '[^ \t\n\r\f]+')) AS tokens
    FROM paragraphs
),
guessed AS (
    SELECT tokens, CASE WHEN tokens = 0 THEN 0 ELSE (1::BIGINT << floor(log2(tokens))::INT) END AS g FROM sizes
),
bucketed AS (
    SELECT tokens, CASE WHEN tokens = 0 THEN 0 WHEN g > tokens THEN g >> 1 WHEN (g << 1) <= tokens THEN g << 1 ELSE g END AS b
    FROM guessed
)
SELECT b::BIGINT AS min_tokens, count(*)::BIGINT AS paragraphs, sum(tokens)::BIGINT AS tokens, max(tokens)::BIGINT AS largest
FROM bucketed
GROUP BY b
