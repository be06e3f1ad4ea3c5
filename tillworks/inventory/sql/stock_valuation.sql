-- uses: current_stock
SELECT store_id, category, count(*) AS products, sum(stock_on_hand)::BIGINT AS units,
       sum(stock_on_hand * base_price_aed)::DOUBLE AS list_value_aed,
       coalesce(sum(stock_on_hand * unit_cost_aed), 0)::DOUBLE AS cost_value_aed,
       sum(if(unit_cost_aed IS NULL, stock_on_hand, 0))::BIGINT AS uncosted_units,
       sum(if(ordered, 0, stock_on_hand))::BIGINT AS idle_units
FROM current_stock
JOIN products_raw USING (product_id)
LEFT JOIN (SELECT DISTINCT product_id, store_id, true AS ordered FROM sales_raw) USING (product_id, store_id)
WHERE category IS NOT NULL GROUP BY store_id, category
