-- The store dimension after a load. New stores have no key here.
SELECT *, false AS is_new FROM dim_stores
UNION ALL
SELECT store_id, NULL, 'Store ' || store_id, 'Central City', 'Central Region', true
FROM (SELECT store_id FROM ({{ clean_sales }}) UNION SELECT store_id FROM ({{ clean_inventory }}))
ANTI JOIN dim_stores USING (store_id)
