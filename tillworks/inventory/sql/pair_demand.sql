-- uses: paid_orders
SELECT product_id, store_id, sum(least(qty, 12))::BIGINT AS sold,
       (SELECT max(order_day) - min(order_day) + 1 FROM paid_orders) AS history_days
FROM paid_orders GROUP BY product_id, store_id
