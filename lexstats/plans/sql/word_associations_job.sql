-- The ten words most associated with each common word, by log-likelihood ratio of shared paragraphs.
WITH lines AS (
    SELECT regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+') AS w FROM paragraphs
),
numbered AS (
    SELECT row_number() OVER () AS p, list_distinct(w) AS w FROM cleaned
),
held AS MATERIALIZED (
    SELECT p, unnest(w) AS word FROM numbered
),
common AS (
    SELECT word, count(*) AS f FROM held GROUP BY word HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT count(*) FROM cleaned)
),
kept AS MATERIALIZED (
    SELECT p, word, f FROM held JOIN common USING (word)
),
cells AS (
    SELECT a.word, b.word AS other, count(*) AS b, a.f AS f, b.f AS s, (SELECT count(*) FROM cleaned) AS n
    FROM kept a JOIN kept b ON a.p = b.p AND a.word <> b.word GROUP BY a.word, b.word, a.f, b.f
),
scored AS (
    SELECT word, other, b,
           2 * (b * ln(b / (f::DOUBLE * s / n))
              + CASE WHEN f > b THEN (f - b) * ln((f - b) / (f::DOUBLE * (n - s) / n)) ELSE 0 END
              + CASE WHEN s > b THEN (s - b) * ln((s - b) / ((n - f)::DOUBLE * s / n)) ELSE 0 END
              + CASE WHEN n - f - s + b > 0 THEN (n - f - s + b) * ln((n - f - s + b) / ((n - f)::DOUBLE * (n - s) / n)) ELSE 0 END) AS score
    FROM cells WHERE b::HUGEINT * n > f::HUGEINT * s
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY score DESC, other) AS rank, other AS other_word, b AS para_count, score
FROM scored QUALIFY rank <= 10
