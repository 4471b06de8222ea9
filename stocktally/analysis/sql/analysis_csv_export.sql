-- uses: profitable_rows
-- A quantity is at most the p-quantile if the first of its equals stands at or before position p × (n − 1).
SELECT * EXCLUDE (smaller, n),
       nullif(total_purchase_dollars::DOUBLE / total_purchase_quantity::DOUBLE, 'NaN'::DOUBLE) AS unit_purchase_price,
       CASE WHEN 3 * smaller <= n - 1 THEN 'Small' WHEN 3 * smaller <= 2 * (n - 1) THEN 'Medium'
            ELSE 'Large' END AS order_size,
       ((total_purchase_quantity - total_sales_quantity) * purchase_price)::DECIMAL(25, 2) AS unsold_inventory_value
FROM (
    SELECT *, rank() OVER (ORDER BY total_purchase_quantity) - 1 AS smaller, count(*) OVER () AS n FROM profitable_rows
)
