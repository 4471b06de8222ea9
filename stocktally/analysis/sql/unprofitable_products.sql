-- uses: vendor_sales_summary, profitable_rows
SELECT vendor_number, brand, description, gross_profit,
       CASE WHEN total_sales_quantity <= 0 THEN 'not_sold' WHEN gross_profit < 0 THEN 'loss'
            ELSE 'no_margin' END AS reason,
       ((total_purchase_quantity - total_sales_quantity) * purchase_price)::DECIMAL(25, 2) AS unsold_inventory_value
FROM (SELECT * FROM vendor_sales_summary EXCEPT ALL SELECT * FROM profitable_rows)
