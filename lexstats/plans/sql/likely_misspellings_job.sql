-- Rare words one edit away from a word at least 20 times as frequent, with the most frequent such word.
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
counts AS (
    SELECT word, count(*) AS n FROM (SELECT unnest(list_distinct(w)) AS word FROM cleaned) GROUP BY word HAVING len(word) >= 4
),
-- Every text that a word can become by losing or changing one character; changed ones hold a mark.
forms AS (
    SELECT word, n, unnest(list_distinct(flatten(list_transform(range(1, len(word) + 1), lambda i: [
        word[1:i - 1] || word[i + 1:len(word)], word[1:i - 1] || chr(1) || word[i + 1:len(word)]])) || [word])) AS form
    FROM counts
),
pairs AS (
    SELECT DISTINCT a.word, a.n, b.word AS other, b.n AS other_n
    FROM forms a JOIN forms b ON a.form = b.form AND b.n >= 20 * a.n
    WHERE (contains(a.form, chr(1)) AND len(a.word) = len(b.word)) OR (a.form = a.word) <> (b.form = b.word) AND abs(len(a.word) - len(b.word)) = 1
)
SELECT word, n AS para_count, other AS suggestion, other_n AS suggestion_para_count
FROM pairs QUALIFY row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) = 1
