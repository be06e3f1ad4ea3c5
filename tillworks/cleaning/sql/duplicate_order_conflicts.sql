-- uses: timed_order_rows
-- Wrapping a value in a list makes null count as a value of its own.
SELECT order_id, count(*) AS copies, count(placed_at) AS valid_copies,
       CASE WHEN count(placed_at) > 1 THEN date_diff('second', min(placed_at), max(placed_at)) // 60 END
           AS minutes_apart,
       concat_ws(',',
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [store_id]) > 1, 'store_id', NULL),
           if(count(DISTINCT [qty]) > 1, 'qty', NULL),
           if(count(DISTINCT [selling_price_aed]) > 1, 'selling_price_aed', NULL),
           if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
           if(count(DISTINCT [payment_status]) > 1, 'payment_status', NULL),
           if(count(DISTINCT [return_flag]) > 1, 'return_flag', NULL)) AS conflicts
FROM timed_order_rows GROUP BY order_id HAVING count(*) > 1
