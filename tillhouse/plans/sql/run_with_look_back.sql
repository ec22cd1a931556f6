-- The counters see everything since the earlier checkpoints, and the tables only what is newer than their own rows.
WITH stored AS (SELECT source_name AS name, checkpoint AS stored_checkpoint FROM ({{ source_checkpoints }})),
earlier_state AS (
    SELECT source_name,
           last_extracted_at - to_days(IF(source_name = 'inventory_api', 0, 7)) AS last_extracted_at
    FROM load_state
),
counted AS (WITH load_state AS (FROM earlier_state) FROM ({{ run_incremental_load }})),
newer_sales AS ({{ newer_than_stored(sales_feed; {{ read_time(updated_at) }}; fct_sales; sale_id; sale_id) }}),
newer_products AS (
    {{ newer_than_stored(product_feed; {{ read_time(updated_at) }}; dim_products; product_id; product_id) }}
),
newer_customers AS ({{ newer_than_stored(crm_customers; updated_at; dim_customers; id; customer_id) }}),
merged AS (
    WITH load_state AS (FROM earlier_state),
         sales_feed AS (FROM newer_sales),
         product_feed AS (FROM newer_products),
         crm_customers AS (FROM newer_customers)
    FROM ({{ run_incremental_load }})
)
SELECT name, counted.extracted, counted.valid, counted.duplicates, counted.dropped,
       greatest(counted.checkpoint, stored_checkpoint) AS checkpoint, merged.table_rows, merged.control_total
FROM counted JOIN merged USING (name) LEFT JOIN stored USING (name)
