-- uses: vendor_summary_raw
SELECT name AS column_name, value AS null_count, (SELECT count(*) FROM vendor_summary_raw) AS row_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM vendor_summary_raw) ON COLUMNS(*))
