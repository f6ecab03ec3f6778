-- Every place of five phrases in the paragraphs of the corpus; the phrases are given as their words.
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
    SELECT line_id, para_no, regexp_extract_all(clean, '[^ \t\n\r\f]+') AS w FROM cleaned
),
asked(phrase, parts) AS (
    VALUES ('of the', ['of', 'the']), ('A the, a', ['a', 'the', 'a']), ('a a', ['a', 'a']),
           ('well-known', ['well-known']), ('the[3]', ['the', '[3]'])
),
places AS (
    SELECT line_id, para_no, w, unnest(range(len(w))) AS pos FROM words
)
SELECT phrase, line_id, para_no, pos FROM places JOIN asked ON w[pos + 1] = parts[1] AND w[pos + 1:pos + len(parts)] = parts
