-- uses: earliest_orders
-- Orders with their raw values and, as clean_*, their repaired ones.
WITH priced AS (
    SELECT o.*, base_price_aed,
           round(((base_price_aed - selling_price_aed) * 10000)::DOUBLE / nullif(base_price_aed * 100, 0)) AS implied
    FROM earliest_orders o LEFT JOIN products_raw USING (product_id)
)
SELECT *,
       least(qty, 12) AS clean_qty,
       coalesce(discount_pct, (CASE WHEN implied BETWEEN 0 AND 100 THEN implied ELSE 0 END)::DECIMAL(5, 2))
           AS clean_points,
       CASE WHEN selling_price_aed > 2 * base_price_aed THEN round(base_price_aed * (100 - clean_points) * 0.01, 2)
            ELSE selling_price_aed END AS clean_price
FROM priced
