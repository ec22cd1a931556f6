WITH customers AS (
    SELECT customer_id,
           CAST(DATE '2025-03-31' - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sale_date) AS frequency,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS monetary
    FROM fct_sales
    WHERE customer_id IS NOT NULL AND sale_date <= DATE '2025-03-31'
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM customers
