-- Every stock count with its cleaned values, its own flaw, and its place among the counts of its shelf
WITH typed AS (
    SELECT seq, received_at,
           {{ strip(store_id) }} AS store_id,
           {{ strip(product_id) }} AS product_id,
           {{ read_number(quantity_on_hand) }} AS on_hand,
           coalesce({{ read_number(reorder_level) }}, 10) AS minimum,
           CAST({{ read_time(last_restock_date) }} AS DATE) AS last_restock_date,
           {{ read_time(updated_at) }} AS updated_at
    FROM inventory_feed
)
SELECT seq, received_at, store_id, product_id,
       CAST(trunc(on_hand) AS INTEGER) AS quantity_on_hand,
       CAST(trunc(minimum) AS INTEGER) AS reorder_level,
       last_restock_date, updated_at,
       CASE WHEN store_id IS NULL OR product_id IS NULL THEN 'missing_field'
            WHEN updated_at IS NULL THEN 'bad_updated_at'
            WHEN NOT coalesce(on_hand >= 0 AND minimum >= 0, false) THEN 'bad_value' END AS flaw,
       CASE WHEN store_id IS NOT NULL AND product_id IS NOT NULL AND updated_at IS NOT NULL THEN row_number() OVER (
           PARTITION BY store_id, product_id ORDER BY updated_at DESC NULLS LAST, seq DESC
       ) END AS place
FROM typed
