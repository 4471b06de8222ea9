-- uses: csv_columns, csv_lines
SELECT line_id, file_name, column_position, column_name,
       CASE WHEN texts[column_position] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN texts[column_position] END AS cell,
       regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(trim(cell) AS BIGINT) IS NOT NULL AS is_integer
FROM csv_lines JOIN csv_columns USING (file_name)
WHERE flaw IS NULL
