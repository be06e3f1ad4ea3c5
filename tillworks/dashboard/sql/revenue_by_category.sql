-- uses: enriched_lines
SELECT category, coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed,
       (row_number() OVER (ORDER BY revenue_aed DESC, category))::INTEGER AS sort_no
FROM enriched_lines WHERE category IS NOT NULL GROUP BY category
