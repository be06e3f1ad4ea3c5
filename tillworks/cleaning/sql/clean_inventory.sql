SELECT snapshot_date, product_id, store_id,
       CASE WHEN s.stock_on_hand < 9999 THEN greatest(s.stock_on_hand, 0) END AS stock_on_hand,
       reorder_point, lead_time_days,
       CASE WHEN s.stock_on_hand < 0 THEN 'negative_stock' WHEN s.stock_on_hand >= 9999 THEN 'extreme_stock' END
           AS issue_type
FROM (SELECT DISTINCT * FROM inventory_snapshot) s
