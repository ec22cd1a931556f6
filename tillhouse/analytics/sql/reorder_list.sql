SELECT store_id, product_id, stock_status,
       CAST(greatest(reorder_level + ceil(30 * avg_daily_sales_30d) - quantity_on_hand, 1) AS BIGINT) AS order_quantity,
       CAST(order_quantity * CAST(cost_price AS DECIMAL(19, 2)) AS DECIMAL(22, 2)) AS order_cost,
       row_number() OVER (
           PARTITION BY store_id ORDER BY stock_status <> 'OUT_OF_STOCK', avg_daily_sales_30d DESC, product_id
       ) AS priority
FROM ({{ mart_inventory_balance }}) LEFT JOIN dim_products USING (product_id)
WHERE stock_status IN ('OUT_OF_STOCK', 'CRITICAL_LOW') AND coalesce(is_active, true)
