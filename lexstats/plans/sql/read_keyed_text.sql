-- Keyed lines split at their first tab.
WITH keyed AS (
    SELECT file_path, line_no,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
           CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS text
    FROM keyed_records
)
SELECT file_path, line_no, key, text FROM keyed
