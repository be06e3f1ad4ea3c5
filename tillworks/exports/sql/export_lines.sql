-- The non-empty lines of all exports, with their unquoted fields if all quotes are closed.
SELECT folder, file_name, line_no = min(line_no) OVER (PARTITION BY folder, file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
            THEN [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] END AS fields
FROM sales_csv_lines WHERE line_text <> ''
