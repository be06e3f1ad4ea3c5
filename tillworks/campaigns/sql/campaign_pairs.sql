-- Every campaign with each known product and store in its scope.
SELECT campaign_id, start_date, end_date, greatest(end_date - start_date + 1, 0) AS campaign_days,
       c.discount_pct AS points, promo_budget_aed, product_id, store_id, base_price_aed, unit_cost_aed
FROM campaign_plan c
JOIN stores s ON c.city IN (s.city, 'All') AND c.channel IN (s.channel, 'All')
JOIN products_raw p ON c.category IN (p.category, 'All')
