-- uses: peak_season_lines
WITH offers (facet, option_value) AS (
    SELECT 'store', store_name FROM peak_season_lines
    UNION SELECT 'category', category FROM peak_season_lines WHERE store_name = 'Lantern Quay'
    UNION SELECT 'channel', channel FROM peak_season_lines WHERE store_name = 'Lantern Quay' AND category = 'Larder'
)
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY option_value))::INTEGER AS sort_no
FROM offers WHERE option_value IS NOT NULL
