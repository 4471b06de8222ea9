-- uses: purchase_pareto
WITH top_ten AS (
    SELECT count(*) AS vendors, coalesce(arg_max(cumulative_pct, rank_no), 0) AS share FROM purchase_pareto
)
SELECT *, (SELECT share FROM top_ten) AS top_ten_pct, (SELECT printf('%.2f%%', share) FROM top_ten) AS top_ten_label
FROM (
    SELECT rank_no, vendor_name, contribution_pct FROM purchase_pareto
    UNION ALL
    SELECT (vendors + 1)::INT, 'Other Vendors', greatest(round(100 - share, 2), 0) FROM top_ten
)
