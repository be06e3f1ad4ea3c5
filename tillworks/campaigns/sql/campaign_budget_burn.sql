-- uses: covered_orders
WITH calendar AS (
    SELECT campaign_id, promo_budget_aed AS budget,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS order_day
    FROM campaign_plan
), daily AS (
    SELECT campaign_id, order_day, budget, count(order_id) AS orders,
           sum(greatest(qty * (base_price_aed - selling_price_aed), 0)) AS spend
    FROM calendar
    LEFT JOIN (SELECT * FROM covered_orders WHERE status = 'Paid' AND return_flag = 0) USING (campaign_id, order_day)
    GROUP BY ALL
)
SELECT campaign_id, order_day AS campaign_day, orders, spend::DOUBLE AS spend_aed,
       (sum(spend) OVER so_far)::DOUBLE AS cumulative_aed, sum(spend) OVER so_far > budget AS over_budget
FROM daily WINDOW so_far AS (PARTITION BY campaign_id ORDER BY order_day)
