-- Rows of every corpus file listed once, and of the merged inbox file listed twice.
WITH listing AS (
    SELECT DISTINCT file_path FROM corpus_lines
    UNION ALL
    SELECT 'inbox/merged/all-sources.txt'
)
SELECT c.file_path, c.line_no, c.text FROM corpus_lines c JOIN listing l ON c.file_path = l.file_path
