-- Run counters of the keyed job.
WITH keyed AS (
    SELECT file_path, line_no,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS text
    FROM keyed_records
),
numbered AS (
    SELECT row_number() OVER () AS rid, * FROM keyed
),
kwords AS (
    SELECT rid, unnest(regexp_extract_all(lower(regexp_replace(replace(replace(regexp_replace(text, '--|[.,"_;:?]', ' ', 'g'), '[', ' ['), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}]\p{M}*)Σ(\p{M}*)([^\p{L}\p{M}'']|''[^\p{L}]|''$|$)', '\1ς\2\3', 'g')), '[^ \t\n\r\f]+')) AS word FROM numbered
),
ktf AS (
    SELECT rid, word, count(*)::BIGINT AS tf FROM kwords GROUP BY rid, word
)
SELECT (SELECT count(*) FROM keyed_records)::BIGINT AS input_documents,
       (SELECT count(*) FROM ktf)::BIGINT AS output_words,
       (SELECT count(DISTINCT word) FROM ktf)::BIGINT AS input_words
