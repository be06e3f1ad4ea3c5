-- uses: clean_inventory
SELECT * FROM clean_inventory
WHERE stock_on_hand IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date DESC) = 1
