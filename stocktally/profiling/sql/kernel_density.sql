-- uses: population_values
WITH shapes AS (
    SELECT population, column_name, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM population_values
    GROUP BY population, column_name
    HAVING lo < hi
),
curves AS (
    SELECT population, column_name, point_no::INT AS point_no, lo + (hi - lo) * point_no / 199 AS x,
           avg(exp(-pow((lo + (hi - lo) * point_no / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, unnest(range(200)) AS point_no FROM shapes) JOIN population_values USING (population, column_name)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density) FROM curves
