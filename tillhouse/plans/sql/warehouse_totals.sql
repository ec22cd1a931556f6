-- The size and control total of each source's table, and of each mart as of date $1
SELECT 'products_json' AS name, count(*) AS table_rows, coalesce(sum(retail_price), 0) AS total FROM dim_products
UNION ALL SELECT 'customers_postgres', count(*), NULL FROM dim_customers
UNION ALL SELECT 'sales_csv', count(*), coalesce(sum(profit_amount), 0) FROM fct_sales
UNION ALL SELECT 'inventory_api', count(*), CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT)
          FROM fct_inventory_snapshots
UNION ALL SELECT * FROM ({{ mart_totals($1) }})
