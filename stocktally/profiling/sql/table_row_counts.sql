-- uses: raw_table_overview
SELECT table_name, row_count, column_count FROM raw_table_overview
