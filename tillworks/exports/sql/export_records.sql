-- uses: export_lines
-- The well-formed data lines, with their header's names and null for missing values.
SELECT folder, file_name, header.fields AS names,
       [if(field IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, field) FOR field IN line.fields] AS cells
FROM export_lines line JOIN export_lines header USING (folder, file_name)
WHERE header.is_header AND NOT line.is_header AND len(line.fields) = len(header.fields)
