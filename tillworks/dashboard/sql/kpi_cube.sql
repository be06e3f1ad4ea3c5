-- uses: enriched_lines
SELECT coalesce(e.store_name, 'All') AS store_name, coalesce(e.category, 'All') AS category,
       coalesce(e.channel, 'All') AS channel, coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed,
       coalesce(sum(gross_profit_aed), 0)::DOUBLE AS gross_profit_aed, count(DISTINCT sale_id) AS orders,
       sum(discount_pct) * 100 / count(discount_pct) AS avg_discount_pct
FROM enriched_lines e
GROUP BY CUBE (e.store_name, e.category, e.channel)
HAVING count(*) > 0
   AND (grouping(e.store_name) = 1 OR e.store_name <> 'All')
   AND (grouping(e.category) = 1 OR e.category <> 'All')
   AND (grouping(e.channel) = 1 OR e.channel <> 'All')
