-- uses: purchase_listing_pairs
SELECT vendor_name,
       regexp_replace(vendor_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_name,
       count(DISTINCT vendor_number) AS vendor_count
FROM purchase_listing_pairs
GROUP BY vendor_name
