WITH last_sales AS (
    SELECT store_id, product_id, max(sale_date) AS last_sale_date FROM fct_sales GROUP BY 1, 2
)
SELECT store_id, product_id, quantity_on_hand, last_sale_date,
       CAST(DATE '2025-03-31' - last_sale_date AS INTEGER) AS idle_days,
       CAST(quantity_on_hand * CAST(cost_price AS DECIMAL(22, 2)) AS DECIMAL(22, 2)) AS tied_up_cost
FROM ({{ latest_stock_levels }})
LEFT JOIN last_sales USING (store_id, product_id)
LEFT JOIN dim_products USING (product_id)
WHERE quantity_on_hand > 0 AND (idle_days IS NULL OR idle_days > 90)
