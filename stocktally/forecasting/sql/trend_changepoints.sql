-- uses: forecast_series
WITH histories AS (
    SELECT vendor_no, list(ds ORDER BY ds) AS days, 4 * count(*) // 5 AS h, least(25, h - 1) AS s
    FROM forecast_series
    WHERE sales_dollars IS NOT NULL
    GROUP BY vendor_no
)
SELECT vendor_no, j::INT AS changepoint_no, days[round(j * (h - 1) / s)::INT + 1] AS ds,
       (ds - days[1]) / (days[-1] - days[1]) AS scaled_time
FROM (SELECT *, unnest(range(1, s + 1)) AS j FROM histories)
