WITH headers AS (
    SELECT received_at, cells,
           ['sale_id', 'sale_date', 'store_id', 'product_id', 'quantity', 'unit_price', 'updated_at'] AS essential,
           essential || ['customer_id', 'discount', 'total_amount', 'payment_method'] AS expected
    FROM ({{ csv_lines }})
    WHERE position = 0
)
SELECT coalesce(array_to_string(list_sort([c FOR c IN expected IF c NOT IN cells]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct([c FOR c IN cells IF c NOT IN expected])), ','), '')
           AS extra_columns,
       count(*) AS files,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       bool_and(list_has_all(cells, essential)) AS loadable
FROM headers
GROUP BY 1, 2
