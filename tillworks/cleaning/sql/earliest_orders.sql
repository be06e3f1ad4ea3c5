-- uses: labelled_order_rows
SELECT * FROM labelled_order_rows WHERE copy_no = 1 AND placed_at IS NOT NULL
