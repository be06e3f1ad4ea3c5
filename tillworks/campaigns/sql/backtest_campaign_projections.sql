-- uses: labelled_order_rows, paid_orders
WITH finished AS (
    SELECT * FROM campaign_plan WHERE end_date BETWEEN start_date AND (SELECT max(order_day) FROM paid_orders)
),
known_then AS (
    SELECT campaign_id, r.* FROM finished JOIN labelled_order_rows r ON load_date < start_date
    WHERE placed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, order_id ORDER BY placed_at, row_id) = 1
),
history AS (SELECT * FROM known_then WHERE status = 'Paid' AND return_flag = 0),
covered AS (
    SELECT campaign_id, product_id, store_id, true AS is_covered FROM finished c
    JOIN stores s ON c.city IN ('All', s.city) AND c.channel IN ('All', s.channel)
    JOIN products_raw p ON c.category IN ('All', p.category)
),
earlier AS (
    SELECT campaign_id, (max(order_day) - min(order_day) + 1)::INTEGER AS history_days,
           coalesce(sum(least(qty, 12)) FILTER (is_covered), 0)::BIGINT AS history_units
    FROM history LEFT JOIN covered USING (campaign_id, product_id, store_id) GROUP BY campaign_id
),
actual AS (
    SELECT campaign_id, sum(least(qty, 12)) AS sold
    FROM paid_orders JOIN covered USING (product_id, store_id) JOIN finished USING (campaign_id)
    WHERE order_day BETWEEN start_date AND end_date GROUP BY campaign_id
)
SELECT campaign_id, history_days, history_units,
       history_units / history_days * (end_date - start_date + 1) * (1 + 1.5 * discount_pct / 100) AS projected_units,
       coalesce(sold, 0)::BIGINT AS actual_units,
       (projected_units - actual_units) / nullif(actual_units, 0) AS relative_error
FROM finished JOIN earlier USING (campaign_id) LEFT JOIN actual USING (campaign_id)
