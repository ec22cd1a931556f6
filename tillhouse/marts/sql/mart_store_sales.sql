WITH stores AS (
    SELECT store_id,
           coalesce(store_name, 'Store ' || store_id) AS store_name,
           coalesce(city, 'Unknown') AS city,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
           CAST(sum(profit_amount) AS DECIMAL(22, 2)) AS total_profit,
           count(*) AS orders_count,
           CAST(sum(quantity) AS BIGINT) AS items_sold
    FROM fct_sales LEFT JOIN dim_stores USING (store_id)
    GROUP BY 1, 2, 3
)
SELECT *,
       {{ ratio(total_revenue; orders_count) }} AS avg_order_value,
       (SELECT 1 + count(DISTINCT other.total_revenue) FROM stores AS other
        WHERE other.total_revenue > stores.total_revenue) AS revenue_rank,
       {{ ratio(100 * total_revenue; sum(total_revenue) OVER ()) }} AS store_revenue_share_pct
FROM stores
