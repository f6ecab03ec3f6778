-- Words and distinct words of every paragraph.
WITH lines AS (
    SELECT line_id, file_path, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT line_id, file_path, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT line_id, file_path, generate_subscripts(a, 1) - 1 AS para_no, unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT line_id, file_path, para_no, regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+') AS w FROM paragraphs
)
SELECT line_id, para_no::BIGINT AS para_no, file_path, len(w)::BIGINT AS tokens,
       len(list_distinct(w))::BIGINT AS distinct_words
FROM cleaned
