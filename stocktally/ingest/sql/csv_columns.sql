SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position, len(fields) AS width,
       unnest([if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields]) AS column_name
FROM (SELECT *, regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields FROM drop_files)
WHERE file_name LIKE '%.csv'
