-- The second run overwrites every row that the first one upserted, so only the first run's snapshots are left over.
WITH first_counts AS ({{ on_deltas({{ clean_inventory }}) }}),
     no_state AS (FROM load_state WHERE false),
     second_run AS (WITH load_state AS (FROM no_state) FROM ({{ run_full_load }}))
SELECT * FROM ({{ with_extra_snapshots(FROM second_run; FROM first_counts) }})
