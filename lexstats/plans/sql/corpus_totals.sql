-- Overall size figures of the corpus.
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
para_words AS (
    SELECT line_id, para_no, count(*) AS n FROM words GROUP BY line_id, para_no
)
SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS rows,
       (SELECT count(*) FROM corpus_lines WHERE text IS NULL)::BIGINT AS null_texts,
       (SELECT count(*) FROM paragraphs)::BIGINT AS paragraphs,
       (SELECT count(*) FROM paragraphs p WHERE NOT EXISTS
            (SELECT 1 FROM para_words w WHERE w.line_id = p.line_id AND w.para_no = p.para_no))::BIGINT AS empty_paragraphs,
       (SELECT count(*) FROM words)::BIGINT AS tokens,
       (SELECT count(*) FROM tf)::BIGINT AS pairs,
       (SELECT count(DISTINCT word) FROM tf)::BIGINT AS vocabulary
