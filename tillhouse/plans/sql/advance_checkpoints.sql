WITH records AS ({{ judged_records }}), advanced AS (
    SELECT source_name, last_extracted_at AS previous_checkpoint, coalesce(newest, last_extracted_at) AS reached
    FROM load_state
    FULL JOIN (SELECT source_name, max(updated_at) AS newest FROM records WHERE is_kept GROUP BY 1) USING (source_name)
)
SELECT source_name, previous_checkpoint, reached AS last_extracted_at,
       CASE WHEN source_name IN (SELECT source_name FROM ({{ source_checkpoints }}))
            THEN count(record_id) FILTER (reached IS NULL OR updated_at > reached) END AS rows_pending
FROM advanced LEFT JOIN records USING (source_name)
GROUP BY 1, 2, 3
