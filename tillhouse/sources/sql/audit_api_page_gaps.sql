WITH responses AS (
    SELECT batch_id, TRY_CAST(body AS JSON) AS document FROM landed_files WHERE source_name = 'inventory_api'
), pages AS (
    SELECT batch_id,
           {{ json_integer(document; 'offset') }} AS first_place,
           CAST(json_array_length(document, 'items') AS BIGINT) AS size,
           {{ json_integer(document; 'total') }} AS total
    FROM responses
    WHERE json_type(document, 'items') = 'ARRAY' AND first_place IS NOT NULL AND total IS NOT NULL
    UNION ALL
    SELECT batch_id, 0, CAST(json_array_length(document) AS BIGINT) AS size, size
    FROM responses
    WHERE json_type(document) = 'ARRAY'
), polls AS (
    SELECT batch_id, count(*) AS pages, count(DISTINCT first_place) AS offsets, max(total) AS expected,
           list_unique(flatten(list(range(first_place, first_place + size)))) AS covered
    FROM pages
    GROUP BY batch_id
)
SELECT batch_id, responses,
       responses - coalesce(pages, 0) AS failed,
       coalesce(pages - offsets, 0) AS repeated,
       expected,
       CAST(coalesce(covered, 0) AS BIGINT) AS received,
       IF(expected < received, 0, expected - received) AS missing,
       coalesce(missing = 0, false) AS complete
FROM (SELECT batch_id, count(*) AS responses FROM responses GROUP BY batch_id) LEFT JOIN polls USING (batch_id)
