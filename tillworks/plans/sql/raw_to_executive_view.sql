-- uses: costed_sales
SELECT coalesce(order_day::VARCHAR, 'All') AS period, count(*) AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed, coalesce(sum(profit), 0)::DOUBLE AS gross_profit_aed,
       sum(clean_points) / count(*) AS avg_discount_pct
FROM costed_sales GROUP BY ROLLUP (order_day)
