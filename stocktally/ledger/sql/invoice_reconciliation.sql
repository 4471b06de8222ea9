WITH ordered AS (
    SELECT vendor_number, po_number, count(*) AS n,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(dollars), 0) AS amount
    FROM purchases GROUP BY vendor_number, po_number
),
billed AS (
    SELECT vendor_number, po_number, count(*) AS n,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(dollars), 0) AS amount
    FROM vendor_invoice GROUP BY vendor_number, po_number
)
SELECT vendor_number, po_number,
       coalesce(ordered.units, 0)::BIGINT AS line_quantity, coalesce(ordered.amount, 0)::DECIMAL(25, 2) AS line_dollars,
       coalesce(billed.n, 0) AS invoice_count,
       coalesce(billed.units, 0)::BIGINT AS billed_quantity,
       coalesce(billed.amount, 0)::DECIMAL(25, 2) AS billed_dollars,
       CASE WHEN billed.n IS NULL THEN 'not_billed' WHEN ordered.n IS NULL THEN 'no_lines'
            WHEN billed.n > 1 THEN 'billed_repeatedly'
            WHEN ordered.units <> billed.units OR ordered.amount <> billed.amount THEN 'differs'
            ELSE 'matches' END AS outcome
FROM ordered FULL JOIN billed USING (vendor_number, po_number)
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
