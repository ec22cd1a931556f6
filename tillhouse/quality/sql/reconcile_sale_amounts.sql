WITH gaps AS (
    SELECT *,
           total_amount - round(quantity * CAST(unit_price AS DECIMAL(22, 2)) * (1 - coalesce(discount, 0)), 2) AS gap
    FROM fct_sales
)
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       count(*) AS sales,
       count(*) FILTER (gap < -0.01) AS undercharged,
       count(*) FILTER (gap > 0.01) AS overcharged,
       CAST(sum(gap) AS DECIMAL(22, 2)) AS net_gap,
       count(*) FILTER (cost_amount + profit_amount <> total_amount) AS unbalanced
FROM gaps
GROUP BY 1, 2
