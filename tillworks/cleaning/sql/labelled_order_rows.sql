-- uses: timed_order_rows
-- Raw order rows with their day and their normalized payment status.
SELECT *,
       placed_at::DATE AS order_day,
       CASE lower(trim(payment_status, ' '))
           WHEN 'paid' THEN 'Paid' WHEN 'failed' THEN 'Failed' WHEN 'refunded' THEN 'Refunded' ELSE 'Unknown'
       END AS status
FROM timed_order_rows
