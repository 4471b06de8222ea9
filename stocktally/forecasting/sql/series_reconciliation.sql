-- uses: dated_sales, forecast_series
SELECT vendor_no,
       CASE WHEN vendor_no IS NULL THEN 'no_vendor' WHEN ds IS NULL THEN 'no_day'
            WHEN spelling_no > 1 THEN 'other_spelling'
            WHEN vendor_no IN (SELECT vendor_no FROM forecast_series) THEN 'used'
            ELSE 'short_history' END AS outcome,
       coalesce(sum(sales_dollars), 0)::DECIMAL(25, 2) AS sales_dollars,
       coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity
FROM (
    SELECT *, rank() OVER (PARTITION BY vendor_no, ds ORDER BY vendor_name NULLS FIRST) AS spelling_no FROM dated_sales
)
GROUP BY 1, 2
