WITH customers AS (
    SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM fct_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       {{ ratio(100 * active_customers; cohort_size) }} AS retention_pct
FROM fct_sales JOIN customers USING (customer_id)
GROUP BY 1, 2, 3
