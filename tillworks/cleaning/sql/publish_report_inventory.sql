-- uses: current_stock
SELECT product_id, store_id, city || ' ' || channel || ' ' || fulfillment_type AS store_name, category,
       stock_on_hand AS on_hand_units, snapshot_date AS counted_on
FROM (SELECT DISTINCT product_id, store_id FROM inventory_snapshot)
LEFT JOIN current_stock USING (product_id, store_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN products_raw USING (product_id)
