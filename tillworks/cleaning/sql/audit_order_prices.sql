WITH priced AS (
    SELECT *, round(base_price_aed * (100 - discount_pct) * 0.01, 2) AS expected
    FROM sales_raw LEFT JOIN products_raw USING (product_id)
)
SELECT row_id, product_id,
       CASE WHEN base_price_aed IS NULL THEN 'unknown_product'
            WHEN selling_price_aed > expected THEN 'overpriced' ELSE 'underpriced' END AS finding,
       base_price_aed::DOUBLE AS base_price_aed, selling_price_aed::DOUBLE AS selling_price_aed,
       expected::DOUBLE AS expected_price_aed, (qty * (priced.selling_price_aed - expected))::DOUBLE AS difference_aed
FROM priced WHERE base_price_aed IS NULL OR selling_price_aed <> expected
