SELECT store_id, product_id, snapshot_date, snapshot_key, quantity_on_hand, reorder_level
FROM fct_inventory_snapshots
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC, snapshot_key DESC NULLS FIRST)
    = 1
