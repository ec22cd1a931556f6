-- The product dimension after upserting $1. New products have no key here, since any unused one will do.
WITH incoming AS ($1), merged AS (
    SELECT * FROM dim_products ANTI JOIN incoming USING (product_id)
    UNION ALL BY NAME
    SELECT incoming.*, product_key FROM incoming LEFT JOIN dim_products USING (product_id)
)
SELECT product_id, product_key, product_name, category, brand, cost_price, retail_price,
       CAST(retail_price - cost_price AS DECIMAL(22, 2)) AS margin_amount,
       IF(retail_price > 0, {{ ratio(100 * margin_amount; retail_price) }}, 0) AS margin_pct,
       is_active, updated_at
FROM merged
