WITH days AS (
    SELECT store_id, sale_date,
           count(*) AS orders_count,
           {{ ratio(sum(total_amount); count(*)) }} AS avg_check_amount,
           CAST(min(total_amount) AS DECIMAL(22, 2)) AS min_check_amount,
           CAST(max(total_amount) AS DECIMAL(22, 2)) AS max_check_amount
    FROM fct_sales
    GROUP BY 1, 2
), stores AS (
    SELECT store_id, sum(avg_check_amount) AS averages, count(*) AS trading_days FROM days GROUP BY 1
)
SELECT days.*,
       {{ ratio(averages; trading_days) }} AS store_overall_avg_check,
       {{ ratio(avg_check_amount * trading_days - averages; trading_days) }} AS check_deviation_from_avg
FROM days JOIN stores USING (store_id)
