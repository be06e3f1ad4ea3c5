-- uses: repaired_orders, repaired_products
SELECT o.*, clean_qty * clean_price AS revenue, clean_qty * (clean_price - clean_cost) AS profit
FROM repaired_orders o LEFT JOIN repaired_products USING (product_id)
WHERE status = 'Paid' AND return_flag = 0
