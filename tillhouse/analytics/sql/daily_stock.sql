-- Each shelf's last snapshot of every day on which it has one
SELECT store_id, product_id, snapshot_date, arg_max(quantity_on_hand, snapshot_key) AS on_hand
FROM fct_inventory_snapshots
GROUP BY 1, 2, 3
