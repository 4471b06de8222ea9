SELECT vendor_number, sum(freight)::DECIMAL(25, 2) AS freight_cost
FROM vendor_invoice
GROUP BY ALL
