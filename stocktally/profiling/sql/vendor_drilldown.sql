SELECT source_table, brand, po_number, date_text, quantity, unit_price, dollars, freight
FROM (
    SELECT 'store_sales' AS source_table, vendor_no AS vendor_number, brand, sales_date AS date_text,
           sales_quantity AS quantity, sales_price AS unit_price, sales_dollars AS dollars
    FROM store_sales
    UNION ALL BY NAME
    SELECT 'purchases' AS source_table, *, purchase_date::VARCHAR AS date_text, purchase_price AS unit_price
    FROM purchases
    UNION ALL BY NAME
    SELECT 'purchase_prices' AS source_table, *, price AS unit_price FROM purchase_prices
    UNION ALL BY NAME
    SELECT 'vendor_invoice' AS source_table, *, invoice_date::VARCHAR AS date_text FROM vendor_invoice
)
WHERE vendor_number = 4466
