WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT sale_id, product_id FROM report_sales
          WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, count(*) / a.popularity AS confidence,
       count(*) * (SELECT count(DISTINCT sale_id) FROM items) / (a.popularity * b.popularity) AS lift
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity HAVING count(*) >= 3
