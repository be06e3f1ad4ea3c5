-- Raw order rows with placed_at, their time if it is valid, and their place among their order's rows.
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY placed_at NULLS LAST, row_id) AS copy_no
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(order_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND order_time >= '0001'
                THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS placed_at
    FROM sales_raw
)
