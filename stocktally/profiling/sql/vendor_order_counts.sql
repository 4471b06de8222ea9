SELECT vendor_number, count(*) AS invoice_count, count(DISTINCT po_number) AS order_count
FROM vendor_invoice
GROUP BY ALL
