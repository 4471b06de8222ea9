-- uses: vendor_contribution, dollar_labels
SELECT (row_number() OVER (ORDER BY total_sales_dollars DESC, vendor_name))::INT AS rank_no,
       vendor_name, total_sales_dollars, label AS sales_label
FROM vendor_contribution JOIN dollar_labels ON amount = total_sales_dollars
QUALIFY rank_no <= 10
