-- The likeliest corpus of every line without one, by naive Bayes over the words of the other lines.
-- Each word's chance is taken times the vocabulary's size, the same for all corpora, so that sums stay small and lose no digits.
WITH lines AS (
    SELECT corpus, regexp_split_to_array(text, '\r\n|\r|\n') AS a FROM corpus_lines WHERE text IS NOT NULL
),
trimmed AS (
    SELECT corpus, CASE WHEN len(a) > 1 AND a[len(a)] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM lines
),
paragraphs AS (
    SELECT corpus, unnest(a) AS text FROM trimmed
),
cleaned AS (
    SELECT corpus, regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+') AS w FROM paragraphs
),
sizes AS (
    SELECT corpus, count(*) AS n, sum(len(w)) AS t FROM cleaned WHERE corpus IS NOT NULL GROUP BY corpus
),
words AS (
    SELECT corpus, word, count(*) AS c FROM (SELECT corpus, unnest(w) AS word FROM cleaned WHERE corpus IS NOT NULL) GROUP BY corpus, word
),
vocabulary AS (
    SELECT DISTINCT word FROM words
),
asked AS (
    SELECT row_number() OVER () AS r, line_id, coalesce(text, '') AS text FROM corpus_lines WHERE corpus IS NULL
),
tokens AS (
    SELECT r, word, count(*) AS tf
    FROM (SELECT r, unnest(regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+')) AS word FROM asked) SEMI JOIN vocabulary USING (word) GROUP BY r, word
),
scored AS (
    SELECT r, line_id, s.corpus, ln(s.n / (SELECT sum(n) FROM sizes)) + coalesce(sum(tf * ln((coalesce(c, 0) + 1) / ((t + (SELECT count(*) FROM vocabulary)) / (SELECT count(*) FROM vocabulary)))), 0) AS score
    FROM asked CROSS JOIN sizes s LEFT JOIN tokens USING (r) LEFT JOIN words ON words.corpus = s.corpus AND words.word = tokens.word
    GROUP BY r, line_id, s.corpus, s.n
),
best AS (
    SELECT r, max(score) AS top FROM scored GROUP BY r
)
SELECT line_id, arg_min(corpus, corpus) FILTER (score >= top - 1e-12 * greatest(abs(top), 1)) AS likely_corpus, 1 / sum(exp(score - top)) AS probability
FROM scored JOIN best USING (r) GROUP BY r, line_id
