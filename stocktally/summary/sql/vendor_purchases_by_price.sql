SELECT vendor_number, brand, purchase_price, sum(quantity)::BIGINT AS quantity, sum(dollars)::DECIMAL(25, 2) AS dollars
FROM purchases
WHERE vendor_number IS NOT NULL AND brand IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY ALL
