-- Query $2 on the warehouse as a load on date $1 leaves it
WITH next_products AS ({{ loaded_products }}),
     next_customers AS ({{ loaded_customers }}),
     next_sales AS ({{ merged_sales({{ clean_sales }}; FROM next_products) }}),
     next_snapshots AS ({{ appended_snapshots($1) }}),
     next_stores AS ({{ loaded_stores }})
SELECT * FROM (
    WITH dim_products AS (FROM next_products),
         dim_customers AS (FROM next_customers),
         fct_sales AS (FROM next_sales),
         fct_inventory_snapshots AS (FROM next_snapshots),
         dim_stores AS (FROM next_stores)
    SELECT * FROM ($2)
)
