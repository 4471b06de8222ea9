-- uses: profitable_rows
SELECT (row_number() OVER (ORDER BY round(avg(stock_turnover), 9), vendor_name))::INT AS rank_no,
       vendor_name, avg(stock_turnover) AS mean_turnover
FROM profitable_rows
WHERE stock_turnover < 1 AND vendor_name IS NOT NULL
GROUP BY vendor_name
QUALIFY rank_no <= 10
