-- uses: purchase_summary, sales_summary, freight_summary
SELECT *
FROM purchase_summary
LEFT JOIN (SELECT * RENAME (vendor_no AS vendor_number) FROM sales_summary) USING (vendor_number, brand)
LEFT JOIN freight_summary USING (vendor_number)
