SELECT file_id, position, batch_id,
       item ->> 'store_id' AS store_id,
       item ->> 'product_id' AS product_id,
       {{ read_number(item ->> 'quantity_on_hand') }} AS quantity_on_hand,
       {{ read_number(item ->> 'reorder_level') }} AS reorder_level,
       item ->> 'last_restock_date' AS last_restock_date,
       item ->> 'updated_at' AS updated_at
FROM ({{ json_records('inventory_api'; '$.items') }})
