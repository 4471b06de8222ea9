-- uses: forecast_series
SELECT vendor_no, ds, 0 AS days_ahead FROM forecast_series
UNION ALL
SELECT vendor_no, last_ds + days_ahead::INT, days_ahead::INT
FROM (SELECT vendor_no, max(ds) AS last_ds, unnest(range(1, 91)) AS days_ahead FROM forecast_series GROUP BY vendor_no)
