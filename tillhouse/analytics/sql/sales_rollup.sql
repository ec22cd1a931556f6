WITH labelled AS (
    SELECT fct_sales.*, coalesce(region, 'Unknown') AS area, coalesce(category, 'General') AS kind,
           strftime(sale_date, '%Y-%m') AS period
    FROM fct_sales LEFT JOIN dim_stores USING (store_id) LEFT JOIN dim_products USING (product_id)
)
SELECT CAST(3 - grouping(area) - grouping(kind) - grouping(period) AS INTEGER) AS level,
       coalesce(area, 'ALL') AS region,
       coalesce(kind, 'ALL') AS category,
       coalesce(period, 'ALL') AS month,
       count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(profit_amount) AS DECIMAL(22, 2)) AS profit,
       count(DISTINCT customer_id) AS customers
FROM labelled
GROUP BY ROLLUP (area, kind, period)
HAVING count(*) > 0
