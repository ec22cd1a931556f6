WITH sales_feed AS (
    SELECT *, [file_id, position] AS seq, NULL AS received_at FROM ({{ read_sales_csv_files }})
), product_feed AS (
    SELECT * REPLACE (CAST(cost_price AS VARCHAR) AS cost_price, CAST(retail_price AS VARCHAR) AS retail_price),
           [file_id, position] AS seq
    FROM ({{ read_product_json_files }})
), inventory_feed AS (
    SELECT * REPLACE (
               CAST(quantity_on_hand AS VARCHAR) AS quantity_on_hand, CAST(reorder_level AS VARCHAR) AS reorder_level
           ),
           [file_id, position] AS seq, NULL AS received_at
    FROM ({{ read_inventory_api_pages }})
)
SELECT * FROM ({{ load_summary(DATE '2026-01-08') }})
