WITH amounts AS (SELECT COLUMNS('^sales_(quantity|price|dollars)$|^excise_tax$')::DOUBLE FROM store_sales)
SELECT column_name, value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM amounts) ON COLUMNS(*) INTO NAME column_name VALUE value_count)
LEFT JOIN (UNPIVOT amounts ON COLUMNS(*) INTO NAME column_name VALUE v) USING (column_name)
GROUP BY ALL
