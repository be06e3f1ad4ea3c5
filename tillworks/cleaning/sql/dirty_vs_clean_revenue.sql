-- uses: labelled_order_rows
WITH judged AS (
    SELECT store_id, qty, least(qty, 12) AS capped, selling_price_aed AS price,
           CASE WHEN selling_price_aed > 2 * base_price_aed
                THEN round(base_price_aed * (100 - coalesce(discount_pct, 0)) * 0.01, 2)
                ELSE selling_price_aed END AS fixed,
           CASE WHEN placed_at IS NULL THEN 'bad_time'
                WHEN copy_no > 1 THEN 'duplicate'
                WHEN status <> 'Paid' OR return_flag <> 0 THEN 'unpaid'
                ELSE 'kept' END AS fate
    FROM labelled_order_rows LEFT JOIN products_raw USING (product_id)
)
SELECT store_id,
       sum(qty * price)::DOUBLE AS raw_aed,
       sum(if(fate = 'bad_time', qty * price, 0))::DOUBLE AS bad_time_aed,
       sum(if(fate = 'duplicate', qty * price, 0))::DOUBLE AS duplicate_aed,
       sum(if(fate = 'unpaid', qty * price, 0))::DOUBLE AS unpaid_aed,
       sum(if(fate = 'kept', (qty - capped) * price, 0))::DOUBLE AS qty_cap_aed,
       sum(if(fate = 'kept', capped * (price - fixed), 0))::DOUBLE AS price_fix_aed,
       sum(if(fate = 'kept', capped * fixed, 0))::DOUBLE AS clean_aed
FROM judged GROUP BY store_id
