-- Every till record with its cleaned values, its own flaw, and its place among the versions of its sale
WITH typed AS (
    SELECT *,
           coalesce(sale_id <> '' AND sale_date <> '' AND store_id <> '' AND product_id <> '', false) AS complete,
           {{ strip(sale_id) }} AS id,
           {{ read_time(updated_at) }} AS changed,
           CAST({{ read_time(sale_date) }} AS DATE) AS sold_on,
           {{ read_number(quantity) }} AS units,
           {{ read_number(unit_price) }} AS price,
           least(greatest(coalesce({{ read_number(discount) }}, 0), 0), 1) AS reduction,
           {{ read_number(total_amount) }} AS charged,
           upper({{ strip(payment_method) }}) AS paid_by
    FROM sales_feed
)
SELECT seq, received_at,
       id AS sale_id,
       sold_on AS sale_date,
       {{ strip(store_id) }} AS store_id,
       {{ strip(product_id) }} AS product_id,
       nullif(customer_id, '') AS customer_id,
       CAST(trunc(units) AS INTEGER) AS quantity,
       {{ as_written(price) }} AS unit_price,
       CAST({{ as_written(reduction) }} AS DECIMAL(5, 2)) AS discount,
       CAST(CAST(
           round_even(IF(charged > 0, charged, (trunc(units) * price) * (1 - reduction)) * 100, 0) / 100 AS VARCHAR
       ) AS DECIMAL(22, 2)) AS total_amount,
       IF(paid_by IN ('CARD', 'CASH', 'QR', 'ONLINE'), paid_by, 'OTHER') AS payment_method,
       changed AS updated_at,
       CASE WHEN NOT complete THEN 'missing_field'
            WHEN changed IS NULL THEN 'bad_updated_at'
            WHEN sold_on IS NULL THEN 'bad_date'
            WHEN NOT coalesce(units > 0 AND price > 0, false) THEN 'bad_value' END AS flaw,
       CASE WHEN complete AND changed IS NOT NULL
            THEN row_number() OVER (PARTITION BY id, complete ORDER BY changed DESC NULLS LAST, seq DESC) END AS place
FROM typed
