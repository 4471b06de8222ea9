-- uses: csv_columns, csv_cells
SELECT file_name[:-5] AS table_name, column_position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_integer) FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) - count(cell) AS null_count
FROM csv_columns LEFT JOIN csv_cells USING (file_name, column_position, column_name)
GROUP BY file_name, column_position, column_name
