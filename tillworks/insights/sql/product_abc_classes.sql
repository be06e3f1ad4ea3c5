WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sort_no, sum(revenue) OVER best_first AS upto,
           sum(revenue) OVER () AS overall
    FROM (SELECT product_id, sum(unit_price * quantity) AS revenue FROM report_sales GROUP BY product_id)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS revenue_aed, sort_no, upto / overall AS cumulative_share,
       CASE WHEN upto - revenue < 0.80 * overall THEN 'A' WHEN upto - revenue < 0.95 * overall THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
