-- uses: earliest_orders, clean_inventory
SELECT order_id, order_day, o.product_id, o.store_id, qty, snapshot_date AS counted_on, stock_on_hand,
       qty > stock_on_hand AS oversold
FROM earliest_orders o
LEFT JOIN (SELECT * FROM clean_inventory WHERE stock_on_hand IS NOT NULL) s
    ON s.product_id = o.product_id AND s.store_id = o.store_id AND snapshot_date <= order_day
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC) = 1
