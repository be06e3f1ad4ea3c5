-- uses: covered_orders
WITH covered AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS reach FROM covered_orders)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_orders,
       sum(a.qty * a.selling_price_aed)::DOUBLE AS shared_revenue_aed,
       count(*) / (a.reach + b.reach - count(*)) AS overlap_share
FROM covered a JOIN covered b ON a.order_id = b.order_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.reach, b.reach
