-- uses: clean_inventory, paid_orders
WITH days AS (
    SELECT product_id, store_id, stock_on_hand, sum(if(qty IS NULL, 0, least(qty, 12))) AS units
    FROM clean_inventory
    LEFT JOIN (SELECT *, order_day AS snapshot_date FROM paid_orders) USING (product_id, store_id, snapshot_date)
    GROUP BY product_id, store_id, snapshot_date, stock_on_hand
)
SELECT product_id, store_id, count(*) FILTER (stock_on_hand = 0) AS empty_days,
       (sum(units) FILTER (stock_on_hand = 0))::BIGINT AS units_while_empty,
       avg(units) FILTER (stock_on_hand > 0) AS daily_units_in_stock,
       if(daily_units_in_stock IS NULL, NULL, greatest(daily_units_in_stock * empty_days - units_while_empty, 0))
           AS lost_units,
       lost_units * base_price_aed AS lost_revenue_aed
FROM days LEFT JOIN products_raw USING (product_id)
GROUP BY product_id, store_id, base_price_aed HAVING empty_days > 0
