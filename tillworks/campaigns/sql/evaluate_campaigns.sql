-- uses: campaign_offers, current_stock
SELECT campaign_id,
       coalesce(sum(volume) / scale, 0) AS units,
       coalesce(sum(volume * price) / scale, 0) AS revenue_aed,
       coalesce(sum(volume * (base_price_aed - price)) / scale, 0) AS spend_aed,
       sum(volume * (price - unit_cost_aed))
           / nullif(sum(volume * price) FILTER (unit_cost_aed IS NOT NULL), 0) AS margin,
       coalesce(sum(greatest(volume - stock_on_hand * scale, 0)) / scale, 0) AS short_units,
       count(volume) - count(stock_on_hand) AS unknown_stock_pairs,
       spend_aed <= c.promo_budget_aed AS budget_ok,
       coalesce(margin >= 0.10, false) AS margin_ok,
       short_units = 0 AS stock_ok
FROM campaign_plan c
LEFT JOIN campaign_offers USING (campaign_id)
LEFT JOIN current_stock USING (product_id, store_id)
GROUP BY campaign_id, c.promo_budget_aed, scale
