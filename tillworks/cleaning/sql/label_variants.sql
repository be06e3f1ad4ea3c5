-- uses: labelled_order_rows
SELECT 'city_raw' AS column_name, city_raw AS raw_value, city AS clean_value, count(*) AS row_count
FROM sales_raw LEFT JOIN city_aliases ON spelling = lower(trim(city_raw, ' '))
WHERE city_raw IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'payment_status', payment_status, status, count(*)
FROM labelled_order_rows WHERE payment_status IS NOT NULL GROUP BY ALL
