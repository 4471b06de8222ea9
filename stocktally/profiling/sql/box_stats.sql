-- uses: fenced_values
SELECT column_name, count(*) AS value_count, q1, q2, q3,
       min(v) FILTER (side IS NULL) AS whisker_low, max(v) FILTER (side IS NULL) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
FROM fenced_values
GROUP BY ALL
