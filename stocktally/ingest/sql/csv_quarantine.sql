-- uses: csv_lines, csv_cells
WITH bad_values AS (
    SELECT line_id, arg_min(column_name, column_position) AS bad_column
    FROM csv_cells
    WHERE cell IS NOT NULL AND (
        column_name IN ('vendor_no', 'vendor_number', 'brand', 'store', 'po_number', 'quantity', 'sales_quantity')
            AND NOT is_integer
        OR column_name IN ('price', 'purchase_price', 'dollars', 'freight',
                           'sales_price', 'sales_dollars', 'excise_tax')
            AND NOT regexp_full_match(cell, ' *[+-]?\d{1,13}(\.\d\d?)? *')
    )
    GROUP BY ALL
)
SELECT line_id, file_name, line_text, coalesce(flaw, 'bad_value') AS reason, bad_column
FROM csv_lines LEFT JOIN bad_values USING (line_id)
WHERE file_name IN ('store_sales.csv', 'purchases.csv', 'purchase_prices.csv', 'vendor_invoice.csv')
  AND (flaw IS NOT NULL OR bad_column IS NOT NULL)
