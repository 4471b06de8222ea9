-- uses: profitable_rows
SELECT *, row_number() OVER largest_first AS rank_no,
       (sum(total_purchase_dollars) OVER largest_first)::DECIMAL(25, 2) AS cumulative_dollars,
       cumulative_dollars::DOUBLE / nullif(sum(total_purchase_dollars) OVER (), 0)::DOUBLE * 100 AS cumulative_pct
FROM (
    SELECT vendor_number, brand, sum(total_purchase_dollars)::DECIMAL(25, 2) AS total_purchase_dollars
    FROM profitable_rows
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY total_purchase_dollars DESC, vendor_number, brand)
