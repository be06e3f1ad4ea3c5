-- uses: campaign_offers
WITH trials AS (
    SELECT campaign_id, c.promo_budget_aed, level, base_price_aed, unit_cost_aed, scale,
           sold * campaign_days * (100 + 1.5 * level) AS volume,
           round(base_price_aed * (100 - level) * 0.01, 2) AS price
    FROM (SELECT *, unnest([5, 10, 15, 20, 25, 30]) AS level FROM campaign_plan) c
    LEFT JOIN campaign_offers USING (campaign_id)
), totals AS (
    SELECT campaign_id, level AS points,
           coalesce(sum(volume * price) / scale, 0) AS revenue_aed,
           coalesce(sum(volume * (base_price_aed - price)) / scale, 0) AS spend_aed,
           sum(volume * (price - unit_cost_aed))
               / nullif(sum(volume * price) FILTER (unit_cost_aed IS NOT NULL), 0) AS margin,
           spend_aed <= promo_budget_aed AND coalesce(margin >= 0.10, false) AS feasible
    FROM trials GROUP BY campaign_id, level, promo_budget_aed, scale
)
SELECT *, feasible AND points = max(points) OVER (PARTITION BY campaign_id, feasible) AS is_deepest FROM totals
