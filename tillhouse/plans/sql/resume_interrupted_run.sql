-- As an uninterrupted run, except that products and customers are extracted from the checkpoints of the first run
WITH whole_run AS ({{ run_incremental_load }}), leftovers AS (
    SELECT name,
           count(record_id) AS extracted,
           count(*) FILTER (is_kept) AS valid,
           count(*) FILTER (place > 1) AS duplicates,
           count(record_id) FILTER (NOT is_kept AND coalesce(place, 1) = 1) AS dropped,
           checkpoint, table_rows, control_total
    FROM whole_run
    LEFT JOIN ({{ judged_records }}) ON name = source_name AND (checkpoint IS NULL OR updated_at > checkpoint)
    WHERE name IN ('products_json', 'customers_postgres')
    GROUP BY name, checkpoint, table_rows, control_total
)
SELECT * FROM whole_run ANTI JOIN leftovers USING (name) UNION ALL SELECT * FROM leftovers
