-- uses: vendor_contribution, dollar_labels
WITH ranked AS (
    SELECT *, (row_number() OVER (ORDER BY contribution_pct DESC, vendor_name))::INT AS rank_no,
           round_even(contribution_pct * 100, 0) AS basis_points
    FROM vendor_contribution
    QUALIFY rank_no <= 10
)
SELECT rank_no, vendor_name,
       (SELECT label FROM dollar_labels WHERE amount = total_purchase_dollars) AS purchase_label,
       (SELECT label FROM dollar_labels WHERE amount = gross_profit) AS profit_label,
       (SELECT label FROM dollar_labels WHERE amount = total_sales_dollars) AS sales_label,
       basis_points / 100 AS contribution_pct,
       sum(basis_points) OVER (ORDER BY rank_no) / 100 AS cumulative_pct
FROM ranked
