-- Query $1 with every source cut down to what changed since its checkpoint
WITH new_sales AS (
    FROM sales_feed WHERE {{ is_after_checkpoint('sales_csv'; {{ read_time(updated_at) }}) }}
), new_products AS (
    FROM product_feed WHERE {{ is_after_checkpoint('products_json'; {{ read_time(updated_at) }}) }}
), new_counts AS (
    FROM inventory_feed WHERE {{ is_after_checkpoint('inventory_api'; {{ read_time(updated_at) }}) }}
), new_customers AS ({{ extract_customer_delta }})
SELECT * FROM (
    WITH sales_feed AS (FROM new_sales),
         product_feed AS (FROM new_products),
         inventory_feed AS (FROM new_counts),
         crm_customers AS (FROM new_customers)
    SELECT * FROM ($1)
)
