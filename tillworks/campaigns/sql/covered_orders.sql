-- uses: earliest_orders, campaign_pairs
SELECT * FROM earliest_orders JOIN campaign_pairs USING (product_id, store_id)
WHERE order_day BETWEEN start_date AND end_date
