-- The cells of every non-empty line of the till files; the header has position 0
WITH files AS (
    SELECT file_id, received_at,
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM landed_files
    WHERE source_name = 'sales_csv'
)
SELECT file_id, received_at,
       CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS position,
       list_transform(
           regexp_extract_all(',' || unnest(lines), ',((?:"[^"]*"|[^",])*)', 1),
           lambda cell: IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
       ) AS cells
FROM files
