-- uses: covered_orders
SELECT campaign_id, order_id, placed_at AS order_time, product_id, store_id,
       row_number() OVER (PARTITION BY order_id ORDER BY points DESC, campaign_id) = 1 AS is_best
FROM covered_orders
