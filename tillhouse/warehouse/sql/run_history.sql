SELECT run_id, CAST(row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS position,
       * EXCLUDE (run_id)
FROM load_runs
QUALIFY position <= 20
