SELECT seq, row_number() OVER (ORDER BY seq) AS position, count(*) OVER () AS total,
       store_id, product_id, quantity_on_hand, reorder_level, last_restock_date, updated_at
FROM (SELECT DISTINCT * FROM inventory_feed)
WHERE {{ read_time(updated_at) }} > TIMESTAMP '2025-03-31 22:00:00'
QUALIFY position BETWEEN 101 AND 600
