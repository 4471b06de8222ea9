-- uses: profitable_rows
SELECT 'top' AS segment, vendor_number, brand, total_sales_dollars, profit_margin,
       quantile_cont(total_sales_dollars::DOUBLE, 0.75) OVER () AS threshold
FROM profitable_rows
QUALIFY total_sales_dollars::DOUBLE >= threshold
UNION ALL
SELECT 'low', vendor_number, brand, total_sales_dollars, profit_margin,
       quantile_cont(total_sales_dollars::DOUBLE, 0.25) OVER () AS threshold
FROM profitable_rows
QUALIFY total_sales_dollars::DOUBLE <= threshold
