-- The objects in the documents of source $1, which are bare arrays or hold their array at path $2
WITH documents AS (
    SELECT file_id, batch_id, TRY_CAST(body AS JSON) AS document FROM landed_files WHERE source_name = $1
), arrays AS (
    SELECT *, json_extract(IF(json_type(document) = 'ARRAY', document, json_extract(document, $2)), '$[*]') AS items
    FROM documents
)
SELECT *
FROM (
    SELECT file_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, batch_id, unnest(items) AS item
    FROM arrays
)
WHERE json_type(item) = 'OBJECT'
