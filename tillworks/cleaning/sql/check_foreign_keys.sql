WITH dangling (table_name, column_name, missing_value) AS (
    SELECT 'sales_raw', 'product_id', product_id FROM sales_raw ANTI JOIN products_raw USING (product_id)
    UNION ALL SELECT 'sales_raw', 'store_id', store_id FROM sales_raw ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'inventory_snapshot', 'product_id', product_id
              FROM inventory_snapshot ANTI JOIN products_raw USING (product_id)
    UNION ALL SELECT 'inventory_snapshot', 'store_id',
    store_id FROM inventory_snapshot ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'campaign_plan', 'city', city FROM campaign_plan ANTI JOIN stores USING (city)
    UNION ALL SELECT 'campaign_plan', 'channel', channel FROM campaign_plan ANTI JOIN stores USING (channel)
    UNION ALL SELECT 'campaign_plan', 'category', category FROM campaign_plan ANTI JOIN products_raw USING (category)
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM dangling WHERE table_name <> 'campaign_plan' OR missing_value <> 'All' GROUP BY ALL
