WITH versions AS (
    SELECT * FROM ({{ judged_sales }}) WHERE place IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM fct_sales
), sales AS (
    SELECT first(store_id ORDER BY updated_at DESC, seq DESC NULLS LAST) AS last_store,
           first(flaw ORDER BY updated_at DESC, seq DESC NULLS LAST) AS last_flaw,
           min(updated_at) AS first_recorded_at,
           count(DISTINCT (updated_at, IF(flaw IS NULL, (
               sale_date, store_id, product_id, customer_id, quantity, unit_price, discount, total_amount, payment_method
           )::VARCHAR, ''))) > 1 AS differs
    FROM versions
    GROUP BY sale_id
)
SELECT last_store AS store_id, CAST(date_trunc('month', first_recorded_at) AS DATE) AS month,
       count(*) AS sales,
       count(*) FILTER (differs) AS corrected,
       count(last_flaw) FILTER (differs) AS voided,
       {{ ratio(100 * corrected; count(*)) }} AS corrected_pct
FROM sales
GROUP BY 1, 2
