-- uses: dated_sales
WITH months AS (
    SELECT vendor_number, brand, month_start, coalesce(bought, 0)::BIGINT AS bought, coalesce(sold, 0)::BIGINT AS sold
    FROM (
        SELECT vendor_number, brand, date_trunc('month', purchase_date)::DATE AS month_start, sum(quantity) AS bought
        FROM purchases GROUP BY ALL
    )
    FULL JOIN (
        SELECT vendor_no AS vendor_number, brand, date_trunc('month', ds)::DATE AS month_start,
               sum(sales_quantity) AS sold
        FROM dated_sales GROUP BY ALL
    ) USING (vendor_number, brand, month_start)
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL AND month_start IS NOT NULL
)
SELECT *, (sum(bought - sold) OVER so_far)::BIGINT AS unsold_units,
       nullif((sum(sold) OVER so_far)::DOUBLE / (sum(bought) OVER so_far)::DOUBLE, 'NaN'::DOUBLE) AS turnover_to_date
FROM months
WINDOW so_far AS (PARTITION BY vendor_number, brand ORDER BY month_start)
