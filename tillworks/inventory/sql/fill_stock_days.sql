-- uses: clean_inventory
WITH calendar AS (
    SELECT product_id, store_id,
           unnest(generate_series(min(snapshot_date), (SELECT max(snapshot_date) FROM clean_inventory),
               INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM clean_inventory GROUP BY product_id, store_id
)
SELECT product_id, store_id, snapshot_date AS stock_day,
       last_value(s.stock_on_hand IGNORE NULLS) OVER so_far AS stock_on_hand,
       (snapshot_date - max(if(s.stock_on_hand IS NULL, NULL, snapshot_date)) OVER so_far)::INTEGER AS age_days,
       reorder_point IS NOT NULL AS has_snapshot
FROM calendar LEFT JOIN clean_inventory s USING (product_id, store_id, snapshot_date)
WINDOW so_far AS (PARTITION BY product_id, store_id ORDER BY snapshot_date)
