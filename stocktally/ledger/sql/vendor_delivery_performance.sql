-- Lists every single unit received, to find the lead times by their rank.
WITH placed AS (
    SELECT vendor_number, po_number, min(purchase_date) AS placed_on, sum(quantity) FILTER (quantity > 0) AS ordered
    FROM purchases
    WHERE purchase_date <= DATE '2024-12-31' AND vendor_number IS NOT NULL AND po_number IS NOT NULL
    GROUP BY ALL
),
arrived AS (
    SELECT vendor_number, quantity, cancelled,
           CASE WHEN placed_on <= received_date THEN received_date - placed_on END AS days
    FROM deliveries LEFT JOIN placed USING (vendor_number, po_number)
    WHERE received_date <= DATE '2024-12-31' AND vendor_number IS NOT NULL AND po_number IS NOT NULL
),
units AS (
    SELECT vendor_number, days, cume_dist() OVER (PARTITION BY vendor_number ORDER BY days) AS share
    FROM (SELECT vendor_number, days, unnest(range(quantity)) FROM arrived WHERE days IS NOT NULL)
)
SELECT vendor_number, coalesce(sum(ordered), 0)::BIGINT AS ordered_units, count(days) AS received_units,
       coalesce(sum(cancelled), 0)::BIGINT AS cancelled_units, count(unmatched) AS unmatched_rows,
       100 * received_units / nullif(ordered_units, 0) AS fill_pct, avg(days) AS mean_lead_days,
       (min(days) FILTER (share >= 0.5))::INT AS median_lead_days,
       (min(days) FILTER (share >= 0.9))::INT AS p90_lead_days
FROM (
    SELECT vendor_number, ordered FROM placed
    UNION ALL BY NAME SELECT * FROM units
    UNION ALL BY NAME SELECT vendor_number, cancelled FROM arrived WHERE days IS NOT NULL AND cancelled > 0
    UNION ALL BY NAME SELECT vendor_number, true AS unmatched FROM arrived WHERE days IS NULL
)
GROUP BY vendor_number
