-- uses: sale_lines
WITH dated AS (
    SELECT revenue,
           CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') THEN try_strptime(sale_date, '%Y-%m-%d')
                WHEN regexp_full_match(sale_date, '\d\d/\d\d/\d{4} \d\d:\d\d')
                    THEN try_strptime(sale_date, '%d/%m/%Y %H:%M')
                ELSE sold_at END AS moment
    FROM sale_lines
)
SELECT moment::DATE AS sale_day, count(*) AS line_count, min(moment) AS first_sale, max(moment) AS last_sale,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue_aed
FROM dated WHERE year(moment) > 0 GROUP BY ALL
