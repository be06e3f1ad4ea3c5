-- uses: sale_lines
WITH lines AS (
    SELECT store_name, sold_at::DATE AS sale_day, revenue FROM sale_lines
    WHERE store_name IS NOT NULL AND sold_at IS NOT NULL
), calendar AS (
    SELECT *
    FROM (SELECT DISTINCT store_name FROM lines),
         (SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM lines)
), weeks AS (
    SELECT store_name, sale_day, revenue, if(count(*) OVER week = 7, sum(revenue) OVER week, NULL) AS week_revenue
    FROM (SELECT store_name, sale_day, coalesce(sum(revenue), 0) AS revenue
          FROM calendar LEFT JOIN lines USING (store_name, sale_day) GROUP BY ALL)
    WINDOW week AS (PARTITION BY store_name ORDER BY sale_day ROWS 6 PRECEDING)
)
SELECT w.store_name, w.sale_day, w.revenue::DOUBLE AS revenue_aed, w.week_revenue::DOUBLE AS week_revenue_aed,
       (w.week_revenue - earlier.week_revenue) / nullif(earlier.week_revenue, 0) AS week_growth
FROM weeks w LEFT JOIN weeks earlier ON earlier.store_name = w.store_name AND earlier.sale_day = w.sale_day - 7
