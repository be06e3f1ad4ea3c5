WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER following_lines AS last_line,
           [line, lead(line) OVER following_lines, lead(line, 2) OVER following_lines] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW following_lines AS (PARTITION BY doc_id ORDER BY line_no)
),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
judged AS (
    SELECT doc_id, line_no, line, coalesce(covered, false) AS removed,
           coalesce(lag(covered) OVER (PARTITION BY doc_id ORDER BY line_no), false) AS follows_removed
    FROM lines
    LEFT JOIN (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, true AS covered FROM later)
    USING (doc_id, line_no)
)
SELECT doc_id,
       if(documents.text IS NULL, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')) AS text,
       count(line_no) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
       count(*) FILTER (removed AND NOT follows_removed) AS n_spans
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
