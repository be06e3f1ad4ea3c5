-- Priced catalog rows with their category's quartiles and fences.
WITH ranks AS (
    SELECT category, p, prices, least(greatest(len(prices) * p + 0.5, 1), len(prices))::DECIMAL(16, 2) AS r
    FROM (SELECT category, list(price_aed ORDER BY price_aed) AS prices
          FROM report_products WHERE price_aed IS NOT NULL GROUP BY category),
         (VALUES (0.25), (0.5), (0.75)) fractions (p)
), boxes AS (
    SELECT category,
           list(prices[floor(r)::BIGINT] + (prices[ceil(r)::BIGINT] - prices[floor(r)::BIGINT]) * (r - floor(r))
                ORDER BY p) AS q
    FROM ranks GROUP BY category
)
SELECT report_products.*, q, q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence
FROM report_products JOIN boxes USING (category) WHERE price_aed IS NOT NULL
