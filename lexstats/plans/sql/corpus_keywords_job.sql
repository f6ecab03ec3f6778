-- The 100 words most typical of each corpus, by log-likelihood ratio.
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
held AS (
    SELECT corpus, word, count(*) AS a
    FROM (SELECT corpus, unnest(list_distinct(w)) AS word FROM cleaned) GROUP BY corpus, word
),
sizes AS (
    SELECT corpus, count(*) AS size, (sum(count(*)) OVER ())::BIGINT AS total FROM paragraphs GROUP BY corpus
),
cells AS (
    SELECT h.corpus, word, a, (sum(a) OVER (PARTITION BY word))::BIGINT - a AS b, size AS n1, total - size AS n2, total AS n
    FROM held h JOIN sizes s ON h.corpus IS NOT DISTINCT FROM s.corpus
),
scored AS (
    SELECT corpus, word, a, b,
           2 * (CASE WHEN a > 0 THEN a * ln(a / (n1::DOUBLE * (a + b) / n)) ELSE 0 END
              + CASE WHEN n1 > a THEN (n1 - a) * ln((n1 - a) / (n1::DOUBLE * (n - a - b) / n)) ELSE 0 END
              + CASE WHEN b > 0 THEN b * ln(b / (n2::DOUBLE * (a + b) / n)) ELSE 0 END
              + CASE WHEN n2 > b THEN (n2 - b) * ln((n2 - b) / (n2::DOUBLE * (n - a - b) / n)) ELSE 0 END) AS score
    FROM cells WHERE n2 > 0 AND a::HUGEINT * n2 > b::HUGEINT * n1
)
SELECT corpus, row_number() OVER (PARTITION BY corpus ORDER BY score DESC, word) AS rank, word, a AS para_count, b AS rest_para_count, score
FROM scored QUALIFY rank <= 100
