SELECT DISTINCT seq, store_id, product_id, quantity_on_hand, reorder_level, last_restock_date,
       CAST(received_at AS DATE) AS snapshot_date, updated_at
FROM ({{ judged_inventory }})
WHERE flaw IS NULL
