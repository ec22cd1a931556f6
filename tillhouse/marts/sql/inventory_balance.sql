-- The inventory mart as of date $1
WITH rates AS (
    SELECT store_id, product_id, {{ ratio(sum(quantity); 30) }} AS rate
    FROM fct_sales
    WHERE sale_date >= $1 - 30
    GROUP BY 1, 2
), shelves AS (
    SELECT store_id, product_id,
           coalesce(store_name, 'Store ' || store_id) AS store_name,
           coalesce(product_name, 'Product ' || product_id) AS product_name,
           coalesce(category, 'General') AS category,
           quantity_on_hand, reorder_level,
           coalesce(rate, 0) AS avg_daily_sales_30d,
           CAST(IF(rate > 0, 10 * {{ ratio(CAST(quantity_on_hand AS BIGINT); 10 * rate) }}, 999) AS DECIMAL(22, 1))
               AS days_of_stock_remaining,
           CASE WHEN quantity_on_hand <= 0 THEN 'OUT_OF_STOCK'
                WHEN quantity_on_hand <= reorder_level THEN 'CRITICAL_LOW'
                WHEN rate > 0 AND quantity_on_hand > 90 * rate THEN 'OVERSTOCK'
                ELSE 'OPTIMAL' END AS stock_status
    FROM ({{ latest_stock_levels }})
    LEFT JOIN rates USING (store_id, product_id)
    LEFT JOIN dim_stores USING (store_id)
    LEFT JOIN dim_products USING (product_id)
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY quantity_on_hand DESC) AS category_stock_rank FROM shelves
