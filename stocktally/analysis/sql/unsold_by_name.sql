-- uses: profitable_rows
SELECT vendor_name,
       sum((total_purchase_quantity - total_sales_quantity) * purchase_price)::DECIMAL(25, 2) AS unsold_value
FROM profitable_rows
GROUP BY ALL
