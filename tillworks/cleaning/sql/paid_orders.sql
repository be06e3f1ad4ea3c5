-- uses: earliest_orders
SELECT * FROM earliest_orders WHERE status = 'Paid' AND return_flag = 0
