-- uses: pair_demand, current_stock
-- Fifteen points off for seven days, on a budget of 50,000. Units are a volume divided by the scale.
WITH offers AS (
    SELECT *, sold * 7 * 100 AS usual_volume, sold * 7 * 122.5 AS volume, 100 * history_days AS scale,
           round(base_price_aed * 0.85, 2) AS price
    FROM pair_demand JOIN stores USING (store_id) JOIN products_raw USING (product_id)
    LEFT JOIN current_stock USING (product_id, store_id)
)
SELECT coalesce(o.city, 'All') AS city, coalesce(o.channel, 'All') AS channel, coalesce(o.category, 'All') AS category,
       sum(volume) / scale AS units,
       sum(volume * price) / scale AS revenue_aed,
       sum(volume * (base_price_aed - price)) / scale AS spend_aed,
       coalesce(sum(volume * (price - unit_cost_aed) - usual_volume * (base_price_aed - unit_cost_aed)), 0) / scale
           AS extra_profit_aed,
       sum(volume * (price - unit_cost_aed))
           / nullif(sum(volume * price) FILTER (unit_cost_aed IS NOT NULL), 0) AS margin,
       greatest(sum(volume * (base_price_aed - price)) - 50000 * scale, 0) / scale AS over_budget_aed,
       greatest(sum(volume * (unit_cost_aed - 0.9 * price)), 0) / scale AS profit_below_floor_aed,
       sum(greatest(volume - stock_on_hand * scale, 0)) / scale AS short_units,
       coalesce(margin >= 0.10, false) AND over_budget_aed = 0 AND short_units = 0 AS feasible
FROM offers o
GROUP BY scale, CUBE (o.city, o.channel, o.category)
HAVING (grouping(o.city) = 1 OR o.city <> 'All')
   AND (grouping(o.channel) = 1 OR o.channel <> 'All')
   AND (grouping(o.category) = 1 OR o.category <> 'All')
