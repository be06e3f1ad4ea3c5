-- uses: labelled_order_rows
-- The state after every load is worked out afresh and compared with the one before.
WITH loads AS (SELECT DISTINCT load_date AS as_of FROM sales_raw),
standing AS (
    SELECT * FROM loads JOIN labelled_order_rows ON load_date <= as_of
    WHERE placed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY placed_at, row_id) = 1
), states AS (
    SELECT as_of, order_day, count(order_id) AS orders, coalesce(sum(qty * selling_price_aed), 0) AS revenue
    FROM (SELECT * FROM loads, (SELECT DISTINCT order_day FROM standing))
    LEFT JOIN (SELECT * FROM standing WHERE status = 'Paid' AND return_flag = 0) USING (as_of, order_day)
    GROUP BY ALL
)
SELECT as_of AS load_date, order_day, orders, revenue::DOUBLE AS revenue_aed,
       orders - lag(orders, 1, 0) OVER by_load AS orders_change,
       (revenue - lag(revenue, 1, 0) OVER by_load)::DOUBLE AS revenue_change_aed
FROM states WINDOW by_load AS (PARTITION BY order_day ORDER BY as_of)
QUALIFY orders_change <> 0 OR revenue_change_aed <> 0
