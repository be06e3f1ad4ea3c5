-- uses: enriched_lines
SELECT product, coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed,
       (row_number() OVER (ORDER BY revenue_aed DESC, product))::INTEGER AS sort_no
FROM enriched_lines WHERE product IS NOT NULL GROUP BY product QUALIFY sort_no <= 10
