-- uses: current_stock
-- A donor gives a receiver as much as their stretches of the running totals overlap.
WITH stretches AS (
    SELECT product_id, city, store_id, stock_on_hand > reorder_point AS gives,
           abs(stock_on_hand - reorder_point) AS gap,
           sum(gap) OVER (PARTITION BY product_id, city, gives ORDER BY gap DESC, store_id) AS upto
    FROM current_stock JOIN stores USING (store_id)
)
SELECT product_id, d.store_id AS from_store_id, r.store_id AS to_store_id,
       (least(d.upto, r.upto) - greatest(d.upto - d.gap, r.upto - r.gap))::BIGINT AS units
FROM stretches d JOIN stretches r USING (product_id, city)
WHERE d.gives AND NOT r.gives AND units > 0
