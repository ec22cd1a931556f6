-- The extraction audit without the time of the run
SELECT source_name, checkpoint,
       count(record_id) AS rows_available,
       count(record_id) FILTER (checkpoint IS NULL OR updated_at > checkpoint) AS rows_extracted,
       count(record_id) FILTER (updated_at <= checkpoint) AS rows_too_old,
       count(record_id) FILTER (updated_at IS NULL) AS rows_without_time,
       max(updated_at) AS newest_updated_at
FROM ({{ source_checkpoints }}) LEFT JOIN ({{ judged_records }}) USING (source_name)
GROUP BY ALL
