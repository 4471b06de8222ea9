-- uses: performance_segments
WITH margins AS (SELECT segment, profit_margin AS v FROM performance_segments WHERE isfinite(profit_margin)),
shapes AS (
    SELECT segment, min(v) < max(v) AS varies, min(v) - if(varies, 0, 0.5) AS lo, max(v) + if(varies, 0, 0.5) AS hi,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM margins
    GROUP BY segment
),
curves AS (
    SELECT segment, 'histogram' AS curve, point_no::INT AS point_no, lo + (point_no + 0.5) * (hi - lo) / 30 AS x,
           (count(*) FILTER (least(floor(30 * (v - lo) / (hi - lo) + 1e-9), 29) = point_no))::DOUBLE AS y
    FROM (SELECT *, unnest(range(30)) AS point_no FROM shapes) JOIN margins USING (segment)
    GROUP BY ALL
    UNION ALL
    SELECT segment, 'density', point_no::INT, lo + (hi - lo) * point_no / 199,
           avg(exp(-pow((lo + (hi - lo) * point_no / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi())))
    FROM (SELECT *, unnest(range(200)) AS point_no FROM shapes WHERE varies) JOIN margins USING (segment)
    GROUP BY ALL
)
SELECT * REPLACE (if(y < 1e-30, 0, y) AS y) FROM curves
