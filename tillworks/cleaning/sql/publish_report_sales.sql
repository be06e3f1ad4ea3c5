-- uses: costed_sales
SELECT order_id AS sale_id, placed_at AS sale_date, product_id,
       city || ' ' || channel || ' ' || fulfillment_type AS store_name, channel, clean_qty AS quantity,
       clean_price::DOUBLE AS unit_price, (clean_points * 0.01)::DOUBLE AS discount_pct,
       revenue::DOUBLE AS revenue_aed, profit::DOUBLE AS gross_profit_aed
FROM costed_sales LEFT JOIN stores USING (store_id)
