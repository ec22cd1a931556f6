WITH takings AS (
    SELECT store_id, sale_date,
           sum(IF(payment_method = 'CARD', total_amount, 0)) AS card_amount,
           sum(IF(payment_method = 'CASH', total_amount, 0)) AS cash_amount,
           sum(IF(payment_method = 'QR', total_amount, 0)) AS qr_amount,
           sum(IF(payment_method = 'ONLINE', total_amount, 0)) AS online_amount,
           sum(IF(payment_method IN ('CARD', 'CASH', 'QR', 'ONLINE'), 0, total_amount)) AS other_amount,
           sum(total_amount) AS revenue
    FROM fct_sales
    GROUP BY 1, 2
)
SELECT store_id, sale_date,
       CAST(COLUMNS(* EXCLUDE (store_id, sale_date)) AS DECIMAL(22, 2)) AS "\0",
       {{ ratio(100 * (card_amount + qr_amount + online_amount); revenue) }} AS cashless_pct
FROM takings
