SELECT * EXCLUDE (sale_key)
FROM ({{ loaded_sales }})
WHERE store_id = 'SH001' AND sale_date BETWEEN DATE '2025-03-15' AND DATE '2025-04-15'
