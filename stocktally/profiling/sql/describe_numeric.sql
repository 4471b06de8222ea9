-- uses: summary_values
WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (vendor_name, description))) FROM vendor_sales_summary)
    ON COLUMNS(*) INTO NAME column_name VALUE value_count
),
sorted AS (
    SELECT column_name, list(v ORDER BY v) AS vs, count(*) - 1 AS last,
           nullif(sum(v) / count(*), 'NaN'::DOUBLE) AS mean,
           CASE WHEN bool_and(isfinite(v)) THEN stddev_samp(v) FILTER (isfinite(v)) END AS deviation
    FROM summary_values
    GROUP BY ALL
),
described AS (
    SELECT *, [
        CASE WHEN q * last % 4 = 0 THEN vs[q * last // 4 + 1]
             ELSE nullif(vs[q * last // 4 + 1] * (1 - q * last % 4 / 4) + vs[q * last // 4 + 2] * (q * last % 4 / 4),
                         'NaN'::DOUBLE) END
        FOR q IN [0, 1, 2, 3, 4]
    ] AS quartiles
    FROM sorted
)
SELECT column_name, value_count, mean AS mean_value, deviation AS std_value, quartiles[1] AS min_value,
       quartiles[2] AS p25, quartiles[3] AS p50, quartiles[4] AS p75, quartiles[5] AS max_value
FROM counts LEFT JOIN described USING (column_name)
