-- The snapshot history after a load on date $1. New snapshots have no key here.
SELECT *, false AS is_new FROM fct_inventory_snapshots
UNION ALL BY NAME
SELECT *, $1 AS snapshot_date, true AS is_new FROM ({{ clean_inventory }})
