-- uses: brand_performance, dollar_labels
SELECT (row_number() OVER (ORDER BY total_sales_dollars DESC, description))::INT AS rank_no,
       description, total_sales_dollars, label AS sales_label
FROM brand_performance JOIN dollar_labels ON amount = total_sales_dollars
QUALIFY rank_no <= 10
