-- uses: vendor_sales_summary
-- Every non-null number of the summary, one per row.
UNPIVOT (
    SELECT vendor_number AS row_vendor, brand AS row_brand,
           gross_profit > 0 AND profit_margin > 0 AND total_sales_quantity > 0 AS is_profitable,
           COLUMNS(* EXCLUDE (vendor_name, description))::DOUBLE
    FROM vendor_sales_summary
)
ON COLUMNS(* EXCLUDE (row_vendor, row_brand, is_profitable)) INTO NAME column_name VALUE v
