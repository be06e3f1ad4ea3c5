-- uses: enriched_lines
SELECT store_name, sale_month,
       (row_number() OVER (PARTITION BY store_name, sale_month ORDER BY revenue_aed DESC, product))::INTEGER AS sort_no,
       product, revenue_aed
FROM (
    SELECT store_name, date_trunc('month', sold_at)::DATE AS sale_month, product,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed
    FROM enriched_lines WHERE sold_at IS NOT NULL AND store_name IS NOT NULL AND product IS NOT NULL GROUP BY ALL
)
QUALIFY sort_no <= 10
