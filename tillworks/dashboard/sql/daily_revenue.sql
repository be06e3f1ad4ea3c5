-- uses: enriched_lines
SELECT sold_at::DATE AS sale_day, coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed
FROM enriched_lines WHERE sold_at IS NOT NULL GROUP BY ALL
