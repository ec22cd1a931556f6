SELECT store_id, sale_date,
       count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS items_sold,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue
FROM ({{ clean_sales }})
GROUP BY 1, 2
