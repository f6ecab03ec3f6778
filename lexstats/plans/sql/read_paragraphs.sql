-- Physical lines of every stored text.
WITH lines AS (
    SELECT line_id, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
)
SELECT line_id, para_no::BIGINT AS para_no, text FROM paragraphs
