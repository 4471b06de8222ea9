-- uses: dated_sales
-- The last day of sales whose week is not all but idle.
WITH days AS (
    SELECT ds, count(*) AS sales
    FROM dated_sales
    WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND ds <= coalesce(loaded_at::DATE + 1, ds)
    GROUP BY ds
),
weeks AS (SELECT *, (SELECT sum(sales) FROM days near WHERE near.ds BETWEEN days.ds - 6 AND days.ds) AS week FROM days)
SELECT max(ds) AS as_of FROM weeks WHERE week > 1 AND week >= 0.02 * (SELECT sum(week * sales) / sum(sales) FROM weeks)
