SELECT fact_table, column_name, missing_id, count(*) AS fact_rows, min(dated) AS first_date, max(dated) AS last_date
FROM (
    SELECT 'fct_sales', 'store_id', store_id, sale_date FROM fct_sales ANTI JOIN dim_stores USING (store_id)
    UNION ALL
    SELECT 'fct_sales', 'product_id', product_id, sale_date FROM fct_sales ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'fct_sales', 'customer_id', customer_id, sale_date FROM fct_sales ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_inventory_snapshots', 'store_id', store_id, snapshot_date
    FROM fct_inventory_snapshots ANTI JOIN dim_stores USING (store_id)
    UNION ALL
    SELECT 'fct_inventory_snapshots', 'product_id', product_id, snapshot_date
    FROM fct_inventory_snapshots ANTI JOIN dim_products USING (product_id)
) AS orphans (fact_table, column_name, missing_id, dated)
WHERE missing_id IS NOT NULL
GROUP BY 1, 2, 3
