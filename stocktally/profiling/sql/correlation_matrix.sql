-- uses: profitable_rows
WITH names AS (
    SELECT column_name FROM (
        UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (vendor_name, description))) FROM profitable_rows)
        ON COLUMNS(*) INTO NAME column_name VALUE n
    )
),
cells AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (vendor_name, description))::DOUBLE
        FROM profitable_rows
    )
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE v
),
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM cells a JOIN cells b USING (row_no)
    WHERE isfinite(a.v) AND isfinite(b.v)
    GROUP BY column_a, column_b
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM names)) AS column_b FROM names)
LEFT JOIN found USING (column_a, column_b)
