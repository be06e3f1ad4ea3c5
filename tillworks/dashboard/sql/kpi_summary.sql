-- uses: enriched_lines
WITH figures AS (
    SELECT coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed,
           coalesce(sum(gross_profit_aed), 0)::DOUBLE AS gross_profit_aed,
           count(DISTINCT sale_id) AS orders, sum(discount_pct) * 100 / count(discount_pct) AS avg_discount_pct,
           min(sold_at)::DATE AS first_day, max(sold_at)::DATE AS last_day,
           round(sum(discount_pct) * 10000 / count(discount_pct)) / 100 AS rounded_discount
    FROM enriched_lines
)
SELECT * EXCLUDE (rounded_discount),
       format('{:,.2f}', revenue_aed) AS revenue_text, format('{:,.2f}', gross_profit_aed) AS profit_text,
       format('{:,}', orders) AS orders_text, format('{:,.2f}', rounded_discount) AS discount_text
FROM figures
