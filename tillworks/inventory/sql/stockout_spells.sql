-- uses: clean_inventory
-- A spell runs from an empty day that follows none to the first empty day that none follows.
WITH empty AS (
    SELECT s.*, before.stock_on_hand AS day_before, after.stock_on_hand AS day_after
    FROM clean_inventory s
    LEFT JOIN (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM clean_inventory) before
        USING (product_id, store_id, snapshot_date)
    LEFT JOIN (SELECT * REPLACE (snapshot_date - 1 AS snapshot_date) FROM clean_inventory) after
        USING (product_id, store_id, snapshot_date)
    WHERE s.stock_on_hand = 0
)
SELECT product_id, store_id, a.snapshot_date AS first_day, min(z.snapshot_date) AS last_day,
       (last_day - first_day + 1)::INTEGER AS spell_days, spell_days > a.lead_time_days AS over_lead_time,
       arg_min(z.day_after IS NOT NULL, z.snapshot_date) AS restocked
FROM empty a JOIN empty z USING (product_id, store_id)
WHERE a.day_before IS DISTINCT FROM 0 AND z.day_after IS DISTINCT FROM 0 AND z.snapshot_date >= a.snapshot_date
GROUP BY product_id, store_id, a.snapshot_date, a.lead_time_days
