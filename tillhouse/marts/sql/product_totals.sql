-- One row per product sold; the name is null if the dimension lacks it
SELECT product_id, product_name,
       coalesce(category, 'General') AS category,
       coalesce(brand, 'Generic') AS brand,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(cost_amount) AS DECIMAL(22, 2)) AS total_cost,
       CAST(sum(profit_amount) AS DECIMAL(22, 2)) AS total_profit
FROM fct_sales LEFT JOIN dim_products USING (product_id)
GROUP BY 1, 2, 3, 4
