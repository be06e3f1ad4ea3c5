-- Products with clean_cost and its source. The median is the fraction n / d, from whole cents.
WITH ratios AS (
    SELECT category, (unit_cost_aed * 100)::HUGEINT AS cost, (base_price_aed * 100)::HUGEINT AS price
    FROM products_raw WHERE unit_cost_aed <= base_price_aed AND base_price_aed > 0
), middles AS (
    SELECT category, grouping(category) = 1 AS overall,
           list({'cost': cost, 'price': price} ORDER BY cost / price)[(count(*) + 1) // 2] AS low,
           list({'cost': cost, 'price': price} ORDER BY cost / price)[count(*) // 2 + 1] AS high
    FROM ratios GROUP BY ROLLUP (category)
), medians AS (
    SELECT category, overall, low.cost * high.price + high.cost * low.price AS n, 2 * low.price * high.price AS d
    FROM middles
), sourced AS (
    SELECT p.*, (base_price_aed * 100)::HUGEINT * coalesce(own.n, every.n) AS n, coalesce(own.d, every.d) AS d,
           CASE WHEN unit_cost_aed <= base_price_aed THEN 'given'
                WHEN own.n IS NOT NULL THEN 'category'
                WHEN every.n IS NOT NULL THEN 'overall'
                ELSE 'none' END AS cost_source
    FROM products_raw p
    LEFT JOIN medians own ON own.category = p.category
    LEFT JOIN medians every ON every.overall
)
SELECT * EXCLUDE (n, d),
       CASE WHEN cost_source = 'given' THEN unit_cost_aed
            ELSE ((sign(n) * ((2 * abs(n) + d) // (2 * d)))::BIGINT * 0.01)::DECIMAL(12, 2) END AS clean_cost
FROM sourced
