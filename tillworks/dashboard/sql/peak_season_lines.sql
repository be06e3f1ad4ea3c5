-- uses: enriched_lines
SELECT * FROM enriched_lines WHERE sold_at IS NULL OR sold_at::DATE BETWEEN '2025-11-15' AND '2025-12-15'
