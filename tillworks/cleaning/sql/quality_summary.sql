-- uses: issue_log, table_sizes
WITH rules (table_name, issue_type) AS (
    SELECT 'sales_raw', unnest(['bad_timestamp', 'duplicate_order', 'city_variant', 'payment_variant',
                                'missing_discount', 'qty_outlier', 'price_outlier'])
    UNION ALL SELECT 'products_raw', unnest(['missing_cost', 'cost_above_price'])
    UNION ALL SELECT 'inventory_snapshot', unnest(['negative_stock', 'extreme_stock'])
)
SELECT table_name, issue_type, rows_before, rows_after, count(action) AS issue_count,
       count(action) / nullif(rows_before, 0) AS issue_rate
FROM rules JOIN table_sizes USING (table_name) LEFT JOIN issue_log USING (table_name, issue_type)
GROUP BY table_name, issue_type, rows_before, rows_after
