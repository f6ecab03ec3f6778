-- Median and 99th percentile of each word's number of occurrences in the paragraphs that contain it.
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
ranked AS (
    SELECT word, count(*) AS n, list_sort(list(tf)) AS counts FROM tf GROUP BY word
)
SELECT word, n::BIGINT AS para_count, counts[((n * 500 + 999) // 1000)::BIGINT] AS median_count,
       counts[((n * 990 + 999) // 1000)::BIGINT] AS p99_count
FROM ranked
