-- uses: csv_records
SELECT line_id, cells['vendor_no']::BIGINT AS vendor_no, cells['vendor_name'] AS vendor_name,
       cells['brand']::BIGINT AS brand, cells['store']::BIGINT AS store, cells['sales_date'] AS sales_date,
       cells['sales_quantity']::BIGINT AS sales_quantity, cells['sales_price']::DECIMAL(15, 2) AS sales_price,
       cells['sales_dollars']::DECIMAL(15, 2) AS sales_dollars, cells['excise_tax']::DECIMAL(15, 2) AS excise_tax
FROM csv_records
WHERE file_name = 'store_sales.csv'
