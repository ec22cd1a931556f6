WITH checked AS (
    SELECT DISTINCT *, concat_ws(',',
        {{ unless('product_id'; product_id IS NOT NULL) }},
        {{ unless('product_name'; product_name IS NOT NULL) }},
        {{ unless('category'; category IS NOT NULL) }},
        {{ unless('cost_price'; {{ read_number(cost_price) }} >= 0) }},
        {{ unless('retail_price'; {{ read_number(retail_price) }} > 0) }},
        {{ unless('updated_at'; {{ read_time(updated_at) }} IS NOT NULL) }}
    ) AS failures
    FROM product_feed
)
SELECT seq, failures = '' AS accepted, nullif(failures, '') AS failed_fields,
       {{ tidy_name(product_name) }} AS product_name,
       {{ tidy_name(category) }} AS category,
       coalesce(brand, 'Generic') AS brand,
       coalesce(is_active, true) AS is_active
FROM checked
