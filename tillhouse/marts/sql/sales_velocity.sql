SELECT store_id, product_id, {{ ratio(sum(quantity); 30) }} AS avg_daily_sales_30d
FROM fct_sales
WHERE sale_date >= DATE '2025-03-31' - 30
GROUP BY 1, 2
