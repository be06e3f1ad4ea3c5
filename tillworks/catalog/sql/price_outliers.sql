-- uses: fenced_prices
SELECT product_id, product, category, price_aed::DOUBLE AS price_aed, if(price_aed < low_fence, 'low', 'high') AS side,
       if(side = 'low', low_fence, high_fence)::DOUBLE AS fence
FROM fenced_prices WHERE price_aed NOT BETWEEN low_fence AND high_fence
