-- uses: repaired_orders
SELECT order_id, row_id, placed_at AS order_time, product_id, store_id, clean_qty AS qty,
       clean_price::DOUBLE AS selling_price_aed, clean_points::DOUBLE AS discount_pct, status AS payment_status,
       return_flag, city
FROM repaired_orders LEFT JOIN city_aliases ON spelling = lower(trim(city_raw, ' '))
