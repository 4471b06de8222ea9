-- uses: brand_performance
SELECT *,
       (SELECT quantile_cont(total_sales_dollars::DOUBLE, 0.15) FROM brand_performance) AS sales_threshold,
       (SELECT quantile_cont(profit_margin, 0.85) FROM brand_performance) AS margin_threshold
FROM brand_performance
