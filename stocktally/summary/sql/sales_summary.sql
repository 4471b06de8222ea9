SELECT vendor_no, brand,
       sum(sales_quantity)::BIGINT AS total_sales_quantity,
       sum(sales_dollars)::DECIMAL(25, 2) AS total_sales_dollars,
       sum(sales_price)::DECIMAL(25, 2) AS total_sales_price,
       sum(excise_tax)::DECIMAL(25, 2) AS total_excise_tax
FROM store_sales
GROUP BY ALL
