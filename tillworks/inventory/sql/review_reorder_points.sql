-- uses: current_stock, paid_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM paid_orders
), daily AS (
    SELECT product_id, store_id, order_day, sum(if(qty IS NULL, 0, least(qty, 12))) AS units
    FROM (SELECT * FROM current_stock LEFT JOIN calendar ON true)
    LEFT JOIN paid_orders USING (product_id, store_id, order_day)
    GROUP BY ALL
)
SELECT product_id, store_id, sum(units) / count(*) AS daily_demand,
       sqrt(count(*) * sum(units * units) - sum(units) * sum(units)) / count(*) AS daily_deviation, reorder_point,
       greatest(ceil(daily_demand * lead_time_days + 1.6448536269514715 * daily_deviation * sqrt(lead_time_days)),
           0)::BIGINT
           AS needed_reorder_point,
       needed_reorder_point > 0 AND stock_on_hand <= needed_reorder_point AS order_now
FROM daily JOIN current_stock USING (product_id, store_id)
GROUP BY product_id, store_id, reorder_point, lead_time_days, stock_on_hand
