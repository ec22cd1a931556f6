-- The summary of loading all records on date $1
WITH sources AS (
    SELECT source_name AS name,
           count(record_id) AS extracted,
           count(*) FILTER (is_kept) AS valid,
           count(*) FILTER (place > 1) AS duplicates,
           coalesce(max(updated_at) FILTER (is_kept), max(checkpoint)) AS reached
    FROM ({{ source_checkpoints }}) LEFT JOIN ({{ judged_records }}) USING (source_name)
    GROUP BY source_name
)
SELECT name, extracted, valid, duplicates, extracted - valid - duplicates AS dropped, reached AS checkpoint,
       table_rows, CAST(total AS DECIMAL(22, 2)) AS control_total
FROM ({{ after_load($1; {{ warehouse_totals($1) }}) }}) LEFT JOIN sources USING (name)
