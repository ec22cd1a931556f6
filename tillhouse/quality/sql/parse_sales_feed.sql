WITH cells AS (
    SELECT DISTINCT seq, nullif(COLUMNS(* EXCLUDE (seq, received_at)), '') AS "\0" FROM sales_feed
), typed AS (
    SELECT seq,
           {{ strip(sale_id) }} AS sale_id,
           CAST({{ read_time(sale_date) }} AS DATE) AS sale_date,
           {{ strip(store_id) }} AS store_id,
           {{ strip(product_id) }} AS product_id,
           customer_id,
           {{ read_number(quantity) }} AS quantity,
           {{ read_number(unit_price) }} AS unit_price,
           {{ read_number(discount) }} AS discount,
           {{ read_number(total_amount) }} AS total_amount,
           {{ strip(payment_method) }} AS payment_method,
           {{ read_time(updated_at) }} AS updated_at,
           list_count([sale_date, quantity, unit_price, discount, total_amount, updated_at]) AS filled
    FROM cells
)
SELECT * EXCLUDE (filled),
       CAST(
           filled - list_count([sale_date, updated_at]) - list_count([quantity, unit_price, discount, total_amount])
           AS INTEGER
       ) AS unreadable_cells
FROM typed
