-- uses: marked_brands, promotion_candidates
SELECT *, description IN (SELECT description FROM promotion_candidates) AS is_candidate
FROM marked_brands
WHERE total_sales_dollars < 10000
