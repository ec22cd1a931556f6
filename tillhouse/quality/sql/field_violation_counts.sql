WITH fields (source_name, field) AS (
    SELECT 'sales_csv', unnest([
        'sale_id', 'sale_date', 'store_id', 'product_id', 'quantity', 'unit_price', 'discount', 'total_amount',
        'payment_method', 'updated_at'
    ])
    UNION ALL
    SELECT 'products_json', unnest([
        'product_id', 'product_name', 'category', 'cost_price', 'retail_price', 'updated_at'
    ])
    UNION ALL
    SELECT 'customers_postgres', unnest(['id', 'first_name', 'last_name', 'created_at', 'updated_at'])
    UNION ALL
    SELECT 'inventory_api', unnest([
        'store_id', 'product_id', 'quantity_on_hand', 'reorder_level', 'last_restock_date', 'updated_at'
    ])
), verdicts (source_name, accepted, failed_fields) AS (
    SELECT 'sales_csv', accepted, failed_fields FROM ({{ validate_sales_records }})
    UNION ALL SELECT 'products_json', accepted, failed_fields FROM ({{ validate_product_records }})
    UNION ALL SELECT 'customers_postgres', accepted, failed_fields FROM ({{ validate_customer_records }})
    UNION ALL SELECT 'inventory_api', accepted, failed_fields FROM ({{ validate_inventory_records }})
)
SELECT source_name, field,
       count(*) FILTER (list_contains(string_split(failed_fields, ','), field)) AS violations,
       count(accepted) AS records,
       {{ ratio(100 * violations; records) }} AS violation_pct
FROM fields LEFT JOIN verdicts USING (source_name)
GROUP BY 1, 2
