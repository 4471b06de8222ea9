-- uses: csv_columns
-- The non-empty lines of the CSV files with their field texts, and what is wrong with their form.
SELECT line_id, file_name, line_text, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quoting'
            WHEN len(fields) > width THEN 'too_many_fields' END AS flaw
FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields FROM drop_lines)
JOIN (SELECT DISTINCT file_name, width FROM csv_columns) USING (file_name)
WHERE line_text <> ''
