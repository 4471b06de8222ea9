-- uses: purchase_summary
WITH counted AS (
    SELECT 'purchases' AS source_table, coalesce(dollars, 0) AS amount, coalesce(purchase_price > 0, false) AS priced,
           (SELECT count(*) FROM purchase_prices l WHERE l.brand = p.brand AND p.purchase_price > 0) AS times
    FROM purchases p
    UNION ALL
    SELECT 'store_sales', coalesce(sales_dollars, 0), true,
           (SELECT count(*) FROM purchase_summary r WHERE r.vendor_number = s.vendor_no AND r.brand = s.brand)
    FROM store_sales s
)
SELECT source_table,
       CASE WHEN NOT priced THEN 'unpriced' WHEN times = 0 THEN 'unmatched' WHEN times = 1 THEN 'once'
            ELSE 'repeatedly' END AS outcome,
       count(*) AS row_count,
       sum(amount)::DECIMAL(25, 2) AS raw_dollars,
       sum(amount * times)::DECIMAL(25, 2) AS counted_dollars
FROM counted
GROUP BY ALL
