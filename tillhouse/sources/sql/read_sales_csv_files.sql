WITH lines AS ({{ csv_lines }})
SELECT file_id, line.position,
       {{ csv_cell('sale_id') }} AS sale_id,
       {{ csv_cell('sale_date') }} AS sale_date,
       {{ csv_cell('store_id') }} AS store_id,
       {{ csv_cell('product_id') }} AS product_id,
       {{ csv_cell('customer_id') }} AS customer_id,
       {{ csv_cell('quantity') }} AS quantity,
       {{ csv_cell('unit_price') }} AS unit_price,
       {{ csv_cell('discount') }} AS discount,
       {{ csv_cell('total_amount') }} AS total_amount,
       IF(list_contains(head.cells, 'payment_method'), {{ csv_cell('payment_method') }}, 'CARD') AS payment_method,
       {{ csv_cell('updated_at') }} AS updated_at
FROM lines AS line JOIN lines AS head USING (file_id)
WHERE head.position = 0 AND line.position > 0 AND len(line.cells) <= len(head.cells)
