-- uses: purchase_listing_pairs
SELECT vendor_number, vendor_name, brand, purchase_price, volume, actual_price,
       (sum(quantity) OVER product)::BIGINT AS total_purchase_quantity,
       (sum(dollars) OVER product)::DECIMAL(25, 2) AS total_dollars
FROM purchase_listing_pairs
WINDOW product AS (PARTITION BY vendor_number, vendor_name, brand)
QUALIFY row_number() OVER (product ORDER BY purchase_price, actual_price NULLS LAST, volume NULLS FIRST) = 1
