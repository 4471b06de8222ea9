-- uses: dated_sales
WITH counted AS (SELECT * FROM opening_stock WHERE counted_on <= DATE '2024-12-31'),
arrived AS (SELECT * FROM deliveries WHERE received_date <= DATE '2024-12-31'),
ordered AS (SELECT * FROM purchases WHERE purchase_date <= DATE '2024-12-31'),
open_orders AS (
    SELECT vendor_number, brand, coalesce(sum(quantity), 0) - (
        SELECT coalesce(sum(a.quantity), 0) + coalesce(sum(a.cancelled), 0) FROM arrived a
        WHERE a.vendor_number = o.vendor_number AND a.brand = o.brand AND a.po_number = o.po_number
    ) AS due
    FROM ordered o
    WHERE po_number IS NOT NULL
    GROUP BY vendor_number, brand, po_number
)
SELECT vendor_number, brand, coalesce(sum(opening), 0)::BIGINT AS opening_units,
       coalesce(sum(received), 0)::BIGINT AS received_units, coalesce(sum(sold), 0)::BIGINT AS sold_units,
       opening_units + received_units - sold_units AS on_hand,
       coalesce(sum(due) FILTER (due > 0), 0)::BIGINT AS on_order
FROM (
    SELECT vendor_number, brand, quantity AS opening FROM counted
    UNION ALL BY NAME SELECT vendor_number, brand, quantity AS received FROM arrived
    UNION ALL BY NAME SELECT vendor_number, brand FROM ordered
    UNION ALL BY NAME SELECT * FROM open_orders
    UNION ALL BY NAME
    SELECT vendor_no AS vendor_number, brand, sales_quantity AS sold FROM dated_sales WHERE ds <= DATE '2024-12-31'
)
WHERE vendor_number IS NOT NULL AND brand IS NOT NULL
GROUP BY vendor_number, brand
