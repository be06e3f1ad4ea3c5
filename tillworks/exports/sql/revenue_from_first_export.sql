-- uses: export_lines, export_records
WITH chosen AS (
    SELECT folder, file_name, list_contains(fields, 'sale_id') AS has_ids,
           list_position(['data/clean/sales_clean.csv', 'sales_clean.csv', 'clean_sales.csv', 'sales.csv'], file_name)
               AS preference,
           CASE WHEN list_contains(fields, 'revenue_aed') THEN 'revenue_aed'
                WHEN list_has_all(fields, ['unit_price', 'quantity']) THEN 'unit_price'
                WHEN list_has_all(fields, ['price', 'quantity']) THEN 'price'
                ELSE 'none' END AS revenue_basis
    FROM (SELECT DISTINCT folder, file_name FROM sales_csv_lines)
    LEFT JOIN (SELECT * FROM export_lines WHERE is_header) USING (folder, file_name)
    QUALIFY preference = min(preference) OVER (PARTITION BY folder)
), totals AS (
    SELECT folder, file_name, revenue_basis, count(cells) AS line_count,
           if(has_ids, count(DISTINCT cells[list_position(names, 'sale_id')]), count(cells)) AS orders,
           coalesce(sum(numbers[list_position(names, nullif(revenue_basis, 'none'))]
                        * if(revenue_basis = 'revenue_aed', 1, numbers[list_position(names, 'quantity')])), 0)::DOUBLE
               AS revenue_aed,
           coalesce(sum(numbers[list_position(names, 'gross_profit_aed')]), 0)::DOUBLE AS gross_profit_aed
    FROM chosen LEFT JOIN (
        SELECT *, [if(regexp_full_match(cell, '-?\d+(\.\d+)?'), try_cast(cell AS DECIMAL(19, 4)), NULL)
                   FOR cell IN cells] AS numbers
        FROM export_records
    ) USING (folder, file_name)
    GROUP BY folder, file_name, revenue_basis, has_ids
)
SELECT * FROM (SELECT DISTINCT folder FROM sales_csv_lines) LEFT JOIN totals USING (folder)
