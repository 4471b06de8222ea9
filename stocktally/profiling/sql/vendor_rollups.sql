SELECT 'purchases' AS rollup_name, brand, purchase_price, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(dollars), 0)::DECIMAL(25, 2) AS dollars
FROM purchases
WHERE vendor_number = 4466 AND brand IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY brand, purchase_price
UNION ALL BY NAME
SELECT 'sales' AS rollup_name, brand, coalesce(sum(sales_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_dollars), 0)::DECIMAL(25, 2) AS dollars,
       coalesce(sum(sales_price), 0)::DECIMAL(25, 2) AS total_sales_price
FROM store_sales
WHERE vendor_no = 4466 AND brand IS NOT NULL
GROUP BY brand
UNION ALL BY NAME
SELECT 'orders' AS rollup_name, count(DISTINCT po_number) AS order_count FROM vendor_invoice WHERE vendor_number = 4466
