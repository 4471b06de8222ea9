-- uses: summary_values
SELECT *,
       CASE WHEN q1 - 1.5 * (q3 - q1) - v > 1e-9 * (q3 - q1) THEN 'low'
            WHEN v - (q3 + 1.5 * (q3 - q1)) > 1e-9 * (q3 - q1) THEN 'high' END AS side
FROM summary_values
JOIN (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM summary_values WHERE isfinite(v) GROUP BY ALL
) USING (column_name)
WHERE isfinite(v)
