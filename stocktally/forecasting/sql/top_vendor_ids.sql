SELECT (row_number() OVER (ORDER BY coalesce(sum(sales_dollars), 0) DESC, vendor_no))::INT AS rank_no,
       vendor_no, coalesce(sum(sales_dollars), 0)::DECIMAL(25, 2) AS total_sales_dollars
FROM store_sales
WHERE vendor_no IS NOT NULL
GROUP BY vendor_no
QUALIFY rank_no <= 10
