WITH cells AS (
    SELECT column_name, cell, {{ strip(cell) }} AS trimmed, count(seq) AS times
    -- The row without a seq keeps every column listed when the feed is empty.
    FROM (SELECT * FROM sales_feed UNION ALL BY NAME SELECT NULL AS seq)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
    GROUP BY ALL
)
SELECT column_name,
       CAST(sum(IF(cell IS NULL, times, 0)) AS BIGINT) AS nulls,
       CAST(sum(IF(trimmed = '', times, 0)) AS BIGINT) AS blanks,
       CAST(sum(IF(trimmed NOT IN ('', cell), times, 0)) AS BIGINT) AS padded,
       count(cell) AS distinct_values,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       any_value(cell ORDER BY times DESC, cell) AS top_value,
       max(IF(cell IS NULL, 0, times)) AS top_count
FROM cells
GROUP BY column_name
