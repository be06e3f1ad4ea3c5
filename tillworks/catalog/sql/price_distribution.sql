-- uses: fenced_prices
SELECT category, count(*) AS price_count, min(price_aed)::DOUBLE AS min_price, q[1]::DOUBLE AS q1,
       q[2]::DOUBLE AS median_price, q[3]::DOUBLE AS q3, max(price_aed)::DOUBLE AS max_price,
       (min(price_aed) FILTER (price_aed >= low_fence))::DOUBLE AS lower_whisker,
       (max(price_aed) FILTER (price_aed <= high_fence))::DOUBLE AS upper_whisker
FROM fenced_prices GROUP BY category, q
