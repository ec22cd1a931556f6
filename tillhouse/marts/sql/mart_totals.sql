-- Each mart's size and control total as of date $1
SELECT name, table_rows, CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS control_total
FROM (
    SELECT 'dm_daily_sales', count(*), sum(total_revenue) FROM ({{ mart_daily_sales }})
    UNION ALL SELECT 'dm_store_sales', count(*), sum(total_revenue) FROM ({{ mart_store_sales }})
    UNION ALL SELECT 'dm_product_sales', count(*), sum(total_revenue) FROM ({{ mart_product_sales }})
    UNION ALL SELECT 'dm_average_check', count(*), sum(avg_check_amount) FROM ({{ mart_average_check }})
    UNION ALL SELECT 'dm_top_products', count(*), sum(total_revenue) FROM ({{ mart_top_products }})
    UNION ALL SELECT 'dm_inventory_balance', count(*), sum(avg_daily_sales_30d) FROM ({{ inventory_balance($1) }})
) AS marts (name, table_rows, total)
