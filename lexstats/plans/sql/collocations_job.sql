-- Neighbouring word pairs with the count to expect by chance.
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
    SELECT line_id, corpus, para_no, regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+') AS w FROM paragraphs
),
pairs AS (
    SELECT line_id, para_no, unnest(w[1:len(w) - 1]) AS first_word, unnest(w[2:len(w)]) AS second_word FROM cleaned WHERE len(w) > 1
),
in_paragraph AS (
    SELECT line_id, para_no, first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL
),
counted AS (
    SELECT first_word, second_word, count(*) AS para_count, sum(n)::BIGINT AS total_count FROM in_paragraph GROUP BY ALL
)
SELECT first_word, second_word, para_count, total_count,
       (sum(total_count) OVER (PARTITION BY first_word))::DOUBLE * (sum(total_count) OVER (PARTITION BY second_word))::DOUBLE
           / (sum(total_count) OVER ())::DOUBLE AS expected_count
FROM counted
