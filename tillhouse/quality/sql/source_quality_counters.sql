SELECT source_name,
       count(record_id) AS extracted,
       count(*) FILTER (is_kept) AS valid,
       count(*) FILTER (place > 1) AS duplicates,
       extracted - valid - duplicates AS dropped,
       CAST(coalesce(sum(metric) FILTER (is_kept), 0) AS BIGINT) AS metric,
       CAST(IF(source_name = 'sales_csv', coalesce(sum(volume) FILTER (is_kept), 0), NULL) AS DECIMAL(22, 2))
           AS sales_volume
FROM ({{ source_checkpoints }}) LEFT JOIN ({{ judged_records }}) USING (source_name)
GROUP BY source_name
