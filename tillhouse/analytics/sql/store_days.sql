-- Each store's revenue on the days on which it sold
SELECT store_id, sale_date, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue FROM fct_sales GROUP BY 1, 2
