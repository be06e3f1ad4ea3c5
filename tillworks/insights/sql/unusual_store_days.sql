-- uses: sale_lines
WITH sold AS (
    SELECT store_name, sold_at::DATE AS sale_day, count(*) AS lines,
           coalesce(lead(sale_day) OVER (PARTITION BY store_name ORDER BY sale_day), max(sale_day) OVER () + 1)
               - sale_day - 1 AS silent_days
    FROM sale_lines WHERE store_name IS NOT NULL AND sold_at IS NOT NULL GROUP BY store_name, sale_day
),
days AS (
    SELECT store_name, sale_day + later::INTEGER AS day, if(later = 0, lines, 0) AS line_count,
           median(line_count) OVER (PARTITION BY store_name, dayofweek(day)) AS usual_lines
    FROM (SELECT *, unnest(generate_series(0, if(silent_days <= 14, silent_days, 0))) AS later FROM sold)
)
SELECT store_name, day AS sale_day, line_count, usual_lines,
       residual / greatest(1.4826 * median(abs(residual)) OVER (PARTITION BY store_name), 0.5) AS score
FROM (SELECT *, sqrt(line_count) - sqrt(usual_lines) AS residual FROM days)
QUALIFY abs(score) >= 3.5
