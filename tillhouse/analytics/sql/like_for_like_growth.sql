WITH months AS (
    SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_amount) AS takings
    FROM fct_sales
    GROUP BY 1, 2
)
SELECT coalesce(region, 'Unknown') AS region, later.month,
       count(*) AS stores,
       CAST(sum(later.takings) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(earlier.takings) AS DECIMAL(22, 2)) AS prior_revenue,
       IF(prior_revenue > 0, {{ ratio(100 * (revenue - prior_revenue); prior_revenue) }}, NULL) AS growth_pct
FROM months AS later JOIN months AS earlier USING (store_id) LEFT JOIN dim_stores USING (store_id)
WHERE later.month = earlier.month + INTERVAL 1 YEAR
GROUP BY 1, 2
