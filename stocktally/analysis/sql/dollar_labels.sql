-- uses: brand_performance, vendor_contribution, unsold_by_name
-- The label of every amount that a report shows.
SELECT amount,
       CASE WHEN amount >= 1000000 THEN printf('%.2fM', amount::DOUBLE / 1000000)
            WHEN amount >= 1000 THEN printf('%.2fK', amount::DOUBLE / 1000)
            ELSE regexp_replace(amount::VARCHAR, '0$', '') END AS label
FROM (
    SELECT total_sales_dollars AS amount FROM brand_performance
    UNION SELECT unnest([total_purchase_dollars, gross_profit, total_sales_dollars]) FROM vendor_contribution
    UNION SELECT unsold_value FROM unsold_by_name
    UNION SELECT coalesce(sum(unsold_value), 0) FROM unsold_by_name
)
