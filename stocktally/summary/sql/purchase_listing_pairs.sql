SELECT purchases.*, listing.actual_price, listing.volume
FROM purchases
JOIN (SELECT brand, price AS actual_price, volume FROM purchase_prices) listing USING (brand)
WHERE purchase_price > 0
