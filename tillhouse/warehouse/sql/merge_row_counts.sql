WITH counts (table_name, staged, known, stored) AS (
    SELECT 'dim_products', count(*), count(product_key), (SELECT count(*) FROM dim_products)
    FROM ({{ clean_products }}) LEFT JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'dim_customers', count(*), count(customer_key), (SELECT count(*) FROM dim_customers)
    FROM ({{ clean_customers }}) LEFT JOIN dim_customers ON id = customer_id
    UNION ALL
    SELECT 'fct_sales', count(*), count(sale_key), (SELECT count(*) FROM fct_sales)
    FROM ({{ clean_sales }}) LEFT JOIN fct_sales USING (sale_id)
    UNION ALL
    SELECT 'fct_inventory_snapshots', count(*), 0, (SELECT count(*) FROM fct_inventory_snapshots)
    FROM ({{ clean_inventory }})
    UNION ALL
    SELECT 'dim_stores', count(*), count(store_key), (SELECT count(*) FROM dim_stores)
    FROM (SELECT store_id FROM ({{ clean_sales }}) UNION SELECT store_id FROM ({{ clean_inventory }}))
    LEFT JOIN dim_stores USING (store_id)
)
SELECT table_name, staged,
       staged - known AS inserted,
       IF(table_name = 'dim_stores', 0, known) AS updated,
       inserted + updated AS merged,
       stored - updated AS untouched
FROM counts
