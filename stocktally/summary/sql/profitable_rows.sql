-- uses: vendor_sales_summary
SELECT * FROM vendor_sales_summary WHERE gross_profit > 0 AND profit_margin > 0 AND total_sales_quantity > 0
