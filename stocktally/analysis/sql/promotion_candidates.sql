-- uses: marked_brands
SELECT * FROM marked_brands
WHERE total_sales_dollars::DOUBLE <= sales_threshold AND margin_threshold - profit_margin < 1e-9
