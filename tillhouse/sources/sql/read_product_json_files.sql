SELECT file_id, position,
       item ->> 'product_id' AS product_id,
       item ->> 'product_name' AS product_name,
       item ->> 'category' AS category,
       item ->> 'brand' AS brand,
       {{ read_number(item ->> 'cost_price') }} AS cost_price,
       {{ read_number(item ->> 'retail_price') }} AS retail_price,
       CASE json_type(item, 'is_active')
           WHEN 'BOOLEAN' THEN (item ->> 'is_active') = 'true'
           WHEN 'VARCHAR' THEN (item ->> 'is_active') <> ''
           ELSE TRY_CAST(item ->> 'is_active' AS DOUBLE) <> 0 END AS is_active,
       item ->> 'updated_at' AS updated_at
FROM ({{ json_records('products_json'; '$.products') }})
