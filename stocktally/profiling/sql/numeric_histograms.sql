-- uses: population_values
WITH ranges AS (
    SELECT population, column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS range_low,
           max(v) + if(min(v) = max(v), 0.5, 0) AS range_high
    FROM population_values
    GROUP BY population, column_name
),
binned AS (
    SELECT population, column_name, v,
           least(floor(30 * (v - range_low) / (range_high - range_low) + 1e-9), 29) AS bin_no
    FROM population_values JOIN ranges USING (population, column_name)
)
SELECT population, column_name, bin_no::INT AS bin_no, range_low, range_high, count(v) AS row_count
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) LEFT JOIN binned USING (population, column_name, bin_no)
GROUP BY ALL
