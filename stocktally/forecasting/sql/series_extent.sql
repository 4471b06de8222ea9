-- uses: dated_sales
SELECT vendor_no, first(vendor_name ORDER BY ds, vendor_name NULLS FIRST) AS vendor_name,
       min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS day_count, day_count >= 14 AS can_forecast,
       CASE WHEN can_forecast THEN last_ds + 90 END AS forecast_end,
       ((SELECT max(ds) FROM dated_sales) - last_ds)::INT AS days_behind
FROM dated_sales
WHERE vendor_no IS NOT NULL AND ds IS NOT NULL
GROUP BY vendor_no
