-- uses: summary_values
SELECT 'all' AS population, column_name, v FROM summary_values WHERE isfinite(v)
UNION ALL
SELECT 'profitable', column_name, v FROM summary_values WHERE isfinite(v) AND is_profitable
