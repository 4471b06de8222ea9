-- uses: profitable_rows
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS rank_no,
       category, count(*) AS row_count
FROM (UNPIVOT profitable_rows ON vendor_name, description INTO NAME column_name VALUE category)
GROUP BY column_name, category
QUALIFY rank_no <= 10
