WITH days AS (
    SELECT sale_date,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
           count(DISTINCT sale_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_items_sold,
           count(DISTINCT customer_id) AS unique_customers
    FROM fct_sales
    GROUP BY sale_date
)
SELECT *,
       {{ ratio(total_revenue; total_orders) }} AS avg_order_value,
       CAST(sum(total_revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date) AS DECIMAL(22, 2))
           AS running_monthly_revenue,
       lag(total_revenue) OVER (ORDER BY sale_date) AS prev_day_revenue,
       IF(prev_day_revenue > 0, {{ ratio(100 * (total_revenue - prev_day_revenue); prev_day_revenue) }}, 0)
           AS dod_growth_pct
FROM days
