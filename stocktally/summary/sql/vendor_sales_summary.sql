-- uses: vendor_summary_raw
WITH cleaned AS (
    SELECT coalesce(vendor_number, 0) AS vendor_number,
           regexp_replace(vendor_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS vendor_name,
           brand,
           regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS description,
           purchase_price,
           coalesce(actual_price, 0) AS actual_price,
           CASE WHEN regexp_full_match(volume, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(volume)::DOUBLE ELSE 0 END AS volume,
           coalesce(total_purchase_quantity, 0) AS total_purchase_quantity,
           coalesce(total_purchase_dollars, 0) AS total_purchase_dollars,
           coalesce(total_sales_quantity, 0) AS total_sales_quantity,
           coalesce(total_sales_dollars, 0) AS total_sales_dollars,
           coalesce(total_sales_price, 0) AS total_sales_price,
           coalesce(total_excise_tax, 0) AS total_excise_tax,
           coalesce(freight_cost, 0) AS freight_cost
    FROM vendor_summary_raw
)
SELECT *,
       (total_sales_dollars - total_purchase_dollars)::DECIMAL(25, 2) AS gross_profit,
       nullif(gross_profit::DOUBLE / total_sales_dollars::DOUBLE * 100, 'NaN'::DOUBLE) AS profit_margin,
       nullif(total_sales_quantity::DOUBLE / total_purchase_quantity::DOUBLE, 'NaN'::DOUBLE) AS stock_turnover,
       nullif(total_sales_dollars::DOUBLE / total_purchase_dollars::DOUBLE, 'NaN'::DOUBLE) AS sales_to_purchase_ratio
FROM cleaned
