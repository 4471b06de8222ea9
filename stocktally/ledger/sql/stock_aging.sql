-- uses: closing_day, dated_sales
-- Lists every single unit received, and keeps of each product as many of the newest as are on hand.
WITH bought AS (SELECT * FROM purchases, closing_day WHERE coalesce(purchase_date <= as_of, true)),
units AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_number, brand ORDER BY purchase_date DESC NULLS LAST) AS newness
    FROM (
        SELECT vendor_number, brand, purchase_date, as_of, unnest(range(sum(quantity)::BIGINT)),
               sum(quantity * greatest(purchase_price, 0))::DOUBLE / sum(quantity) AS unit_cost
        FROM bought
        WHERE quantity > 0
        GROUP BY vendor_number, brand, purchase_date, as_of
    )
),
stock AS (
    SELECT vendor_number, brand, sum(quantity) AS on_hand
    FROM (
        SELECT vendor_number, brand, quantity FROM bought
        UNION ALL
        SELECT vendor_no, brand, -sales_quantity FROM dated_sales, closing_day WHERE coalesce(ds <= as_of, true)
    )
    GROUP BY ALL
)
SELECT vendor_number, brand, ((as_of - purchase_date) // 90 * 90)::INT AS min_age_days,
       count(*) AS unsold_units, sum(unit_cost) AS unsold_cost, as_of
FROM units JOIN stock USING (vendor_number, brand)
WHERE newness <= on_hand
GROUP BY ALL
