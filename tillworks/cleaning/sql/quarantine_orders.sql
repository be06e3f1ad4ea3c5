-- uses: timed_order_rows, earliest_orders
SELECT r.row_id, order_id, r.order_time,
       CASE WHEN coalesce(r.order_time, '') = '' THEN 'missing_timestamp'
            WHEN r.placed_at IS NULL THEN 'bad_timestamp'
            ELSE 'duplicate_order' END AS reason,
       kept.row_id AS kept_row_id
FROM timed_order_rows r LEFT JOIN earliest_orders kept USING (order_id)
WHERE r.row_id IS DISTINCT FROM kept.row_id
