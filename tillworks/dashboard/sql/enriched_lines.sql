-- uses: sale_lines
-- The lines that pass the default filters, once per matching catalog row.
SELECT s.*, p.category, p.product
FROM sale_lines s LEFT JOIN report_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
WHERE sold_at IS NOT NULL OR (SELECT count(sold_at) FROM sale_lines) = 0
