-- uses: export_lines, export_records
SELECT folder, file_name, column_no::INTEGER AS column_no, column_name, count(cells[column_no]) AS value_count,
       count(cells) - value_count AS null_count,
       CASE WHEN value_count = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cells[column_no], '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cells[column_no], '-?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM (SELECT folder, file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
      FROM export_lines WHERE is_header)
LEFT JOIN export_records USING (folder, file_name)
GROUP BY folder, file_name, column_no, column_name
