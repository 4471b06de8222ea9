-- uses: daily_vendor_sales
SELECT *
FROM (
    SELECT * FROM daily_vendor_sales
    WHERE vendor_no IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_no, ds ORDER BY vendor_name NULLS FIRST) = 1
)
QUALIFY count(*) OVER (PARTITION BY vendor_no) >= 14
