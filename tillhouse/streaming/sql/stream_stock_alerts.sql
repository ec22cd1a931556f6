WITH final_low_run AS (
    SELECT *, row_number() OVER newest_first AS age
    FROM ({{ stream_inventory_snapshots }})
    WINDOW newest_first AS (PARTITION BY store_id, product_id ORDER BY updated_at DESC, seq DESC)
    QUALIFY bool_and(quantity_on_hand <= reorder_level) OVER newest_first
)
SELECT store_id, product_id, quantity_on_hand, reorder_level,
       IF(quantity_on_hand = 0, 'OUT_OF_STOCK', 'CRITICAL_LOW') AS stock_status,
       min(updated_at) OVER (PARTITION BY store_id, product_id) AS low_since,
       updated_at
FROM final_low_run
QUALIFY age = 1
