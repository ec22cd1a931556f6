SELECT coalesce(category, 'General') AS category,
       CASE WHEN discount IS NULL OR discount <= 0 THEN 'none'
            WHEN discount <= 0.10 THEN 'low'
            WHEN discount <= 0.20 THEN 'medium'
            ELSE 'high' END AS band,
       count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(profit_amount) AS DECIMAL(22, 2)) AS profit,
       CAST(sum(quantity * CAST(unit_price AS DECIMAL(22, 2)) - total_amount) AS DECIMAL(22, 2)) AS markdown,
       count(*) FILTER (profit_amount < 0) AS loss_orders,
       IF(revenue > 0, {{ ratio(100 * profit; revenue) }}, 0) AS margin_pct
FROM fct_sales LEFT JOIN dim_products USING (product_id)
GROUP BY 1, 2
