-- uses: unsold_by_name, dollar_labels
SELECT (row_number() OVER (ORDER BY unsold_value DESC, vendor_name))::INT AS rank_no,
       vendor_name, unsold_value, label AS unsold_label
FROM unsold_by_name JOIN dollar_labels ON amount = unsold_value
WHERE vendor_name IS NOT NULL
QUALIFY rank_no <= 10
