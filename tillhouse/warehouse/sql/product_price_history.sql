WITH versions AS (
    SELECT product_id, updated_at AS valid_from, cost_price, retail_price
    FROM (SELECT * FROM ({{ judged_products }}) WHERE flaw IS NULL UNION ALL BY NAME SELECT * FROM dim_products)
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY seq DESC NULLS LAST) = 1
), changes AS (
    SELECT *
    FROM versions
    QUALIFY [cost_price, retail_price]
        IS DISTINCT FROM lag([cost_price, retail_price]) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       cost_price, retail_price,
       valid_to IS NULL AS is_current
FROM changes
