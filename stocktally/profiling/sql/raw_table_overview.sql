SELECT 'store_sales' AS table_name, (SELECT count(*) FROM store_sales) AS row_count,
       (SELECT count(*) FROM (DESCRIBE store_sales))::INT AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales)) AS distinct_rows
UNION ALL
SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM (DESCRIBE purchases))::INT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL
SELECT 'purchase_prices', (SELECT count(*) FROM purchase_prices),
       (SELECT count(*) FROM (DESCRIBE purchase_prices))::INT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_prices))
UNION ALL
SELECT 'vendor_invoice', (SELECT count(*) FROM vendor_invoice), (SELECT count(*) FROM (DESCRIBE vendor_invoice))::INT,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoice))
