-- uses: vendor_sales_summary
SELECT check_name, vendor_number, brand, po_number, count(*) AS row_count
FROM (
    SELECT 'price_key' AS check_name, vendor_number, brand FROM purchase_prices
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL
    UNION ALL BY NAME
    SELECT 'price_brand' AS check_name, brand FROM purchase_prices WHERE brand IS NOT NULL
    UNION ALL BY NAME
    SELECT 'invoice_key' AS check_name, vendor_number, po_number FROM vendor_invoice
    WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
    UNION ALL BY NAME
    SELECT 'summary_key' AS check_name, vendor_number, brand FROM vendor_sales_summary
)
GROUP BY ALL
HAVING count(*) > 1
