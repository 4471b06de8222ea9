-- uses: analysis_csv_export
WITH sizes AS (
    SELECT order_size, count(*) AS row_count, min(total_purchase_quantity) AS min_quantity,
           max(total_purchase_quantity) AS max_quantity,
           avg(unit_purchase_price) FILTER (total_purchase_quantity <> 0) AS mean_unit_price
    FROM analysis_csv_export
    GROUP BY ALL
)
SELECT *, 100 * (1 - mean_unit_price / (SELECT nullif(mean_unit_price, 0) FROM sizes WHERE order_size = 'Small'))
          AS reduction_pct
FROM sizes
