-- uses: paid_orders
SELECT category, discount_pct::DOUBLE AS discount_pct, count(*) AS orders, sum(qty)::BIGINT AS units,
       sum(qty * selling_price_aed)::DOUBLE AS revenue_aed,
       sum(qty * (selling_price_aed - unit_cost_aed)) FILTER (unit_cost_aed <= base_price_aed)
           / nullif(sum(qty * selling_price_aed) FILTER (unit_cost_aed <= base_price_aed), 0) AS margin
FROM paid_orders JOIN products_raw USING (product_id)
WHERE discount_pct IS NOT NULL AND qty <= 12 AND category IS NOT NULL AND selling_price_aed <= 2 * base_price_aed
GROUP BY ALL
