-- uses: dated_sales
SELECT vendor_no, vendor_name, ds, sum(sales_dollars)::DECIMAL(25, 2) AS sales_dollars,
       sum(sales_quantity)::BIGINT AS sales_quantity
FROM dated_sales
GROUP BY ALL
