-- uses: vendor_sales_summary
SELECT vendor_number, brand, description, purchase_price, total_purchase_dollars,
       CASE WHEN length(vendor_name) > 100 OR length(description) > 100 THEN 'too_long'
            WHEN greatest(abs(purchase_price), abs(actual_price)) >= 100000000 THEN 'too_large'
            WHEN greatest(abs(total_purchase_dollars), abs(total_sales_dollars), abs(total_sales_price),
                          abs(total_excise_tax), abs(freight_cost), abs(gross_profit)) >= 10000000000000
                THEN 'too_large'
            ELSE 'stored' END AS outcome,
       count(*) OVER (PARTITION BY vendor_number, brand) > 1 AS key_repeats
FROM vendor_sales_summary
