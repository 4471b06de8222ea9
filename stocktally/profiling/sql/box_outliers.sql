-- uses: fenced_values
SELECT column_name, row_vendor AS vendor_number, row_brand AS brand, v AS outlier_value, side
FROM fenced_values
WHERE side IS NOT NULL
