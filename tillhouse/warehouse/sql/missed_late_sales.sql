SELECT *
FROM ({{ sales_change_log }})
ANTI JOIN ({{ on_deltas({{ clean_sales }}) }}) USING (sale_id)
