-- Every catalogue record with its cleaned values, its own flaw, and its place among the versions of its product
WITH typed AS (
    SELECT *,
           product_id IS NOT NULL AND product_name IS NOT NULL AS complete,
           {{ strip(product_id) }} AS id,
           {{ read_time(updated_at) }} AS changed,
           coalesce({{ read_number(cost_price) }}, 0) AS bought_at,
           {{ read_number(retail_price) }} AS sold_at
    FROM product_feed
)
SELECT seq,
       id AS product_id,
       {{ tidy_name(product_name) }} AS product_name,
       coalesce({{ tidy_name(category) }}, 'Uncategorized') AS category,
       coalesce({{ strip(brand) }}, 'Generic') AS brand,
       {{ as_written(bought_at) }} AS cost_price,
       {{ as_written(sold_at) }} AS retail_price,
       coalesce(is_active, true) AS is_active,
       changed AS updated_at,
       CASE WHEN NOT complete THEN 'missing_field'
            WHEN changed IS NULL THEN 'bad_updated_at'
            WHEN NOT coalesce(sold_at > 0 AND bought_at >= 0, false) THEN 'bad_value' END AS flaw,
       CASE WHEN complete AND changed IS NOT NULL
            THEN row_number() OVER (PARTITION BY id, complete ORDER BY changed DESC NULLS LAST, seq DESC) END AS place
FROM typed
