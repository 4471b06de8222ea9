-- uses: purchase_listing_pairs
SELECT vendor_number, vendor_name, brand, description, purchase_price, actual_price, volume,
       sum(quantity)::BIGINT AS total_purchase_quantity,
       sum(dollars)::DECIMAL(25, 2) AS total_purchase_dollars
FROM purchase_listing_pairs
GROUP BY ALL
