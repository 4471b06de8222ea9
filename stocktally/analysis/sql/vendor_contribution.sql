-- uses: profitable_rows
SELECT *,
       total_purchase_dollars::DOUBLE / nullif(sum(total_purchase_dollars) OVER (), 0)::DOUBLE * 100 AS contribution_pct
FROM (
    SELECT vendor_name, sum(total_purchase_dollars)::DECIMAL(25, 2) AS total_purchase_dollars,
           sum(gross_profit)::DECIMAL(25, 2) AS gross_profit,
           sum(total_sales_dollars)::DECIMAL(25, 2) AS total_sales_dollars
    FROM profitable_rows
    WHERE vendor_name IS NOT NULL
    GROUP BY ALL
)
