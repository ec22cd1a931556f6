-- The records of all four sources with their verdicts, and what each adds to its source's metrics if it is kept
SELECT *, coalesce(place = 1 AND flaw IS NULL, false) AS is_kept
FROM (
    SELECT 'sales_csv' AS source_name, CAST(seq AS VARCHAR) AS record_id, updated_at, flaw, place,
           quantity AS metric, total_amount AS volume
    FROM ({{ judged_sales }})
    UNION ALL
    SELECT 'products_json', CAST(seq AS VARCHAR), updated_at, flaw, place, IF(is_active, 1, 0), NULL
    FROM ({{ judged_products }})
    UNION ALL
    SELECT 'customers_postgres', raw_id, updated_at, flaw, place, IF(email IS NULL, 0, 1), NULL
    FROM ({{ judged_customers }})
    UNION ALL
    SELECT 'inventory_api', CAST(seq AS VARCHAR), updated_at, flaw, place, quantity_on_hand, NULL
    FROM ({{ judged_inventory }})
)
