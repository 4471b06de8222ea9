-- uses: dated_sales
WITH bought AS (
    SELECT vendor_number, date_trunc('month', purchase_date)::DATE AS month_start, sum(dollars) AS amount
    FROM purchases WHERE purchase_price > 0 GROUP BY ALL
),
sold AS (
    SELECT vendor_no AS vendor_number, date_trunc('month', ds)::DATE AS month_start, sum(sales_dollars) AS amount
    FROM dated_sales GROUP BY ALL
),
shipped AS (
    SELECT vendor_number, date_trunc('month', invoice_date)::DATE AS month_start, sum(freight) AS amount
    FROM vendor_invoice GROUP BY ALL
),
months AS (
    SELECT vendor_number, month_start, coalesce(bought.amount, 0)::DECIMAL(25, 2) AS purchase_dollars,
           coalesce(sold.amount, 0)::DECIMAL(25, 2) AS sales_dollars,
           coalesce(shipped.amount, 0)::DECIMAL(25, 2) AS freight_cost
    FROM bought FULL JOIN sold USING (vendor_number, month_start) FULL JOIN shipped USING (vendor_number, month_start)
    WHERE vendor_number IS NOT NULL AND month_start IS NOT NULL
)
SELECT m.*, (m.sales_dollars - m.purchase_dollars)::DECIMAL(25, 2) AS gross_profit,
       100 * (m.sales_dollars - earlier.sales_dollars)::DOUBLE / earlier.sales_dollars::DOUBLE AS sales_growth_pct
FROM months m
LEFT JOIN months earlier
    ON earlier.vendor_number = m.vendor_number AND earlier.month_start = m.month_start - INTERVAL 12 MONTH
       AND earlier.sales_dollars > 0
