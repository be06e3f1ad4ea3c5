-- uses: timed_order_rows, repaired_orders, repaired_products
WITH order_issues (record_key, row_id, column_name, issue_type, raw_value, clean_value, action) AS (
    SELECT order_id, row_id, 'order_time', 'bad_timestamp', order_time, NULL, 'dropped'
    FROM timed_order_rows WHERE placed_at IS NULL
    UNION ALL
    SELECT order_id, row_id, 'order_id', 'duplicate_order', order_id, NULL, 'dropped'
    FROM timed_order_rows WHERE placed_at IS NOT NULL AND copy_no > 1
    UNION ALL
    SELECT order_id, row_id, 'city_raw', 'city_variant', city_raw, city, 'fixed'
    FROM repaired_orders LEFT JOIN city_aliases ON spelling = lower(trim(city_raw, ' '))
    WHERE city_raw IS NULL OR city_raw NOT IN (SELECT city FROM city_aliases)
    UNION ALL
    SELECT order_id, row_id, 'payment_status', 'payment_variant', payment_status, status, 'fixed'
    FROM repaired_orders WHERE payment_status IS NULL OR payment_status NOT IN ('Paid', 'Failed', 'Refunded')
    UNION ALL
    SELECT order_id, row_id, 'discount_pct', 'missing_discount', NULL, clean_points::VARCHAR, 'fixed'
    FROM repaired_orders WHERE discount_pct IS NULL
    UNION ALL
    SELECT order_id, row_id, 'qty', 'qty_outlier', qty::VARCHAR, '12', 'fixed' FROM repaired_orders WHERE qty > 12
    UNION ALL
    SELECT order_id, row_id, 'selling_price_aed', 'price_outlier', selling_price_aed::VARCHAR, clean_price::VARCHAR,
           'fixed'
    FROM repaired_orders WHERE selling_price_aed > 2 * base_price_aed
)
SELECT 'sales_raw' AS table_name, * FROM order_issues
UNION ALL
SELECT 'products_raw', product_id, NULL, 'unit_cost_aed', if(unit_cost_aed IS NULL, 'missing_cost', 'cost_above_price'),
       unit_cost_aed::VARCHAR, clean_cost::VARCHAR, 'fixed'
FROM repaired_products WHERE cost_source <> 'given'
UNION ALL
SELECT 'inventory_snapshot', concat_ws('|', snapshot_date, product_id, store_id), NULL, 'stock_on_hand',
       if(stock_on_hand < 0, 'negative_stock', 'extreme_stock'), stock_on_hand::VARCHAR,
       if(stock_on_hand < 0, '0', NULL),
       'fixed'
FROM (SELECT DISTINCT * FROM inventory_snapshot) WHERE stock_on_hand NOT BETWEEN 0 AND 9998
