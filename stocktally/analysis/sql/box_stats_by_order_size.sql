-- uses: analysis_csv_export
WITH prices AS (
    SELECT order_size, unit_purchase_price AS v FROM analysis_csv_export WHERE isfinite(unit_purchase_price)
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - v > 1e-9 * (q3 - q1) AS low, v - (q3 + 1.5 * (q3 - q1)) > 1e-9 * (q3 - q1) AS high
    FROM prices
    JOIN (
        SELECT order_size, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
        FROM prices GROUP BY ALL
    ) USING (order_size)
)
SELECT order_size, count(*) AS value_count, q1, q2, q3,
       min(v) FILTER (NOT low) AS whisker_low, max(v) FILTER (NOT high) AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM fenced
GROUP BY ALL
