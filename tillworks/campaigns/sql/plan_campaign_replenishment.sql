-- uses: pair_demand, current_stock
WITH days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', max(end_date), INTERVAL 1 DAY))::DATE AS day FROM campaign_plan
),
offers AS (
    SELECT product_id, store_id, day, max(discount_pct) AS points
    FROM campaign_plan c JOIN days ON day BETWEEN start_date AND end_date
    JOIN stores s ON c.city IN ('All', s.city) AND c.channel IN ('All', s.channel)
    JOIN products_raw p ON c.category IN ('All', p.category)
    GROUP BY ALL
),
needs AS (
    SELECT *, history_days * 100000 AS scale,
           sum(sold * (100000 + coalesce(points, 0) * 1500)::BIGINT)
               OVER (PARTITION BY product_id, store_id ORDER BY day) AS need
    FROM pair_demand JOIN current_stock USING (product_id, store_id) CROSS JOIN days
    LEFT JOIN offers USING (product_id, store_id, day)
)
SELECT product_id, store_id, stock_on_hand, arg_max(need, day) / scale AS needed_units,
       ((arg_max(need, day) + scale - 1) // scale - stock_on_hand)::BIGINT AS order_units,
       min(day) FILTER (need > stock_on_hand * scale) AS short_on,
       short_on - lead_time_days AS order_by, order_by < DATE '2026-01-01' AS too_late
FROM needs GROUP BY product_id, store_id, stock_on_hand, lead_time_days, scale
HAVING arg_max(need, day) > stock_on_hand * scale
