WITH RECURSIVE marks (product_id, kind, mark) AS (
    SELECT product_id, 'name', nullif(lower(trim(product, ' ')), '') FROM report_products
    UNION
    SELECT product_id, 'barcode', lpad(barcode, 13, '0') FROM report_products
    WHERE regexp_full_match(barcode, '[0-9]{11,13}')
), links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there FROM marks a JOIN marks b USING (kind, mark)
    WHERE a.product_id <> b.product_id
), reachable (product_id, other) AS (
    SELECT product_id, product_id FROM report_products WHERE product_id IS NOT NULL
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY product_id
