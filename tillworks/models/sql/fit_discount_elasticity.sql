-- uses: paid_orders
WITH sums AS (
    SELECT category, count(*) AS n, sum(discount_pct) AS x, sum(qty)::BIGINT AS y,
           sum(discount_pct * discount_pct) AS xx, sum(discount_pct * qty) AS xy
    FROM paid_orders JOIN products_raw USING (product_id)
    WHERE discount_pct IS NOT NULL AND qty <= 12 AND category IS NOT NULL GROUP BY category
)
SELECT category, n AS orders,
       (y * xx - x * xy) / nullif(n * xx - x * x, 0) AS intercept,
       100 * (n * xy - x * y) / nullif(n * xx - x * x, 0) AS slope,
       100 * (n * xy - x * y) / nullif(y * xx - x * xy, 0) AS elasticity
FROM sums
