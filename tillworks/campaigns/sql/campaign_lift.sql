-- uses: paid_orders, campaign_pairs
WITH sold AS (
    SELECT campaign_id, order_day >= start_date AS during, least(qty, 12) AS units, units * selling_price_aed AS revenue
    FROM paid_orders JOIN campaign_pairs USING (product_id, store_id)
    WHERE campaign_days > 0 AND order_day BETWEEN start_date - campaign_days::INTEGER AND end_date
)
SELECT campaign_id,
       coalesce(sum(units) FILTER (NOT during), 0)::BIGINT AS units_before,
       coalesce(sum(units) FILTER (during), 0)::BIGINT AS units_during,
       coalesce(sum(revenue) FILTER (NOT during), 0)::DOUBLE AS revenue_before_aed,
       coalesce(sum(revenue) FILTER (during), 0)::DOUBLE AS revenue_during_aed,
       (units_during - units_before) / nullif(units_before, 0) AS unit_lift
FROM campaign_plan LEFT JOIN sold USING (campaign_id) GROUP BY campaign_id
