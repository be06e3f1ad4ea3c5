-- uses: pair_demand, campaign_pairs
-- Each campaign's sold pairs. Their projected units are volume / scale, left undivided so that sums stay exact.
SELECT *, sold * campaign_days * (100 + 1.5 * points) AS volume, 100 * history_days AS scale,
       round(base_price_aed * (100 - points) * 0.01, 2) AS price
FROM pair_demand JOIN campaign_pairs USING (product_id, store_id)
