-- uses: profitable_rows
SELECT description, sum(total_sales_dollars)::DECIMAL(25, 2) AS total_sales_dollars,
       avg(profit_margin) FILTER (isfinite(profit_margin)) AS profit_margin
FROM profitable_rows
WHERE description IS NOT NULL
GROUP BY ALL
