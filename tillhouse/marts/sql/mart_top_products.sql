SELECT product_id, category, coalesce(product_name, 'Product ' || product_id) AS product_name,
       units_sold, total_revenue,
       CAST(row_number() OVER peers AS INTEGER) AS rank_in_category,
       dense_rank() OVER chain AS overall_rank
FROM ({{ product_totals }})
WINDOW peers AS (PARTITION BY category ORDER BY total_revenue DESC, product_id), chain AS (ORDER BY total_revenue DESC)
QUALIFY rank_in_category <= 5
