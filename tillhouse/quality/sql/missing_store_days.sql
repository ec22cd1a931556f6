WITH sales AS (FROM fct_sales WHERE sale_date <= DATE '2025-03-31'), stores AS (
    SELECT store_id, count(*) AS sold, max(sale_date) - min(sale_date) + 1 AS days_open FROM sales GROUP BY 1
), gaps AS (
    SELECT store_id, lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) + 1 AS first_day,
           sale_date - 1 AS last_day
    FROM (SELECT store_id, sale_date FROM sales UNION SELECT store_id, DATE '2025-04-01' FROM stores)
)
SELECT gaps.*,
       CAST(last_day - first_day + 1 AS INTEGER) AS days,
       {{ ratio(sold * days; days_open) }} AS expected_sales,
       expected_sales >= 10 AS is_suspicious,
       last_day = DATE '2025-03-31' AS is_ongoing
FROM gaps JOIN stores USING (store_id)
WHERE last_day >= first_day
