SELECT vendor_number, brand, sum(quantity)::BIGINT AS quantity, min(purchase_price) AS min_paid,
       max(purchase_price) AS max_paid, listed_cost,
       sum(quantity * (purchase_price - listed_cost))::DECIMAL(25, 2) AS variance_dollars
FROM purchases
LEFT JOIN (SELECT vendor_number, brand, min(purchase_price) AS listed_cost FROM purchase_prices GROUP BY ALL)
    USING (vendor_number, brand)
WHERE purchase_price > 0 AND vendor_number IS NOT NULL AND brand IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
