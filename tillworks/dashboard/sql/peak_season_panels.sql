-- uses: peak_season_lines, stock_by_store, stock_share_by_category
WITH chosen AS (SELECT * FROM peak_season_lines WHERE channel = 'App'),
panels (panel, label, amount) AS (
    SELECT 'kpi', 'revenue', coalesce(sum(revenue), 0)::DOUBLE FROM chosen
    UNION ALL SELECT 'kpi', 'gross_profit', coalesce(sum(gross_profit_aed), 0) FROM chosen
    UNION ALL SELECT 'kpi', 'orders', count(DISTINCT sale_id) FROM chosen
    UNION ALL SELECT 'kpi', 'avg_discount', sum(discount_pct) * 100 / count(discount_pct) FROM chosen
    UNION ALL SELECT 'daily', sold_at::DATE::VARCHAR, coalesce(sum(revenue), 0) FROM chosen GROUP BY ALL
    UNION ALL SELECT 'category', category, coalesce(sum(revenue), 0) FROM chosen GROUP BY ALL
    UNION ALL (SELECT 'top_product', product, coalesce(sum(revenue), 0) AS amount FROM chosen
               WHERE product IS NOT NULL GROUP BY ALL ORDER BY amount DESC, product LIMIT 10)
    UNION ALL SELECT 'stock_store', store_name, on_hand_units FROM stock_by_store
    UNION ALL SELECT 'stock_category', category, on_hand_units FROM stock_share_by_category
)
SELECT * FROM panels WHERE label IS NOT NULL
