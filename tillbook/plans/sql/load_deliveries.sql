SELECT *
FROM (
    SELECT dataset, file_name, count(*) FILTER (line_no <> 1 AND regexp_matches(line_text, '\S')) AS "rows"
    FROM export_lines
    GROUP BY dataset, file_name
) LEFT JOIN (
    SELECT dataset, file_name, count(*)::INTEGER AS "columns",
           string_agg(column_name, ', ' ORDER BY position) AS column_list
    FROM header_cells
    GROUP BY dataset, file_name
) USING (dataset, file_name)
