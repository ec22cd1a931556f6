-- What the monthly folders of the sales fact must hold
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       count(*) AS sales,
       count(DISTINCT store_id) AS stores,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date
FROM fct_sales
GROUP BY 1
