-- uses: peak_season_lines
SELECT sale_id, sold_at AS sale_date, product_id, store_name, channel, quantity, category, product,
       revenue::DOUBLE AS revenue_aed
FROM peak_season_lines WHERE store_name = 'Lantern Quay' AND category = 'Larder' AND channel = 'App'
