WITH tiers AS (
    SELECT CASE WHEN customer_id IS NULL THEN 'Anonymous'
                WHEN customer_key IS NULL THEN 'Unknown'
                ELSE coalesce(loyalty_tier, 'Standard') END AS tier,
           CAST(date_trunc('month', sale_date) AS DATE) AS month,
           count(*) AS orders,
           count(DISTINCT customer_id) AS buyers,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue
    FROM fct_sales LEFT JOIN dim_customers USING (customer_id)
    GROUP BY 1, 2
)
SELECT *,
       {{ ratio(revenue; buyers) }} AS revenue_per_buyer,
       {{ ratio(100 * revenue; sum(revenue) OVER (PARTITION BY month)) }} AS revenue_share_pct
FROM tiers
