SELECT CAST(row_number() OVER (ORDER BY category, total_revenue DESC, product_id) AS INTEGER) AS position, *
FROM ({{ mart_product_sales }})
QUALIFY position <= 100
