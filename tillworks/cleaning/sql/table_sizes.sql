-- uses: earliest_orders, clean_inventory
SELECT 'sales_raw' AS table_name, count(*) AS rows_before, (SELECT count(*) FROM earliest_orders) AS rows_after
FROM sales_raw
UNION ALL
SELECT 'products_raw', count(*), count(*) FROM products_raw
UNION ALL
SELECT 'inventory_snapshot', count(*), (SELECT count(*) FROM clean_inventory) FROM inventory_snapshot
