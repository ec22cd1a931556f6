WITH compared AS (
    SELECT sale_id, b.sale_key IS NULL AS is_new,
           concat_ws(',',
               IF(a.sale_date IS DISTINCT FROM b.sale_date, 'sale_date', NULL),
               IF(a.store_id IS DISTINCT FROM b.store_id, 'store_id', NULL),
               IF(a.product_id IS DISTINCT FROM b.product_id, 'product_id', NULL),
               IF(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
               IF(a.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
               IF(a.unit_price IS DISTINCT FROM b.unit_price, 'unit_price', NULL),
               IF(a.discount IS DISTINCT FROM b.discount, 'discount', NULL),
               IF(a.total_amount IS DISTINCT FROM b.total_amount, 'total_amount', NULL),
               IF(a.payment_method IS DISTINCT FROM b.payment_method, 'payment_method', NULL)
           ) AS differing,
           CAST(b.total_amount AS DECIMAL(22, 2)) AS old_total,
           a.total_amount AS new_total,
           coalesce(a.updated_at < b.updated_at, false) AS is_stale
    FROM ({{ clean_sales }}) AS a LEFT JOIN fct_sales AS b USING (sale_id)
)
SELECT sale_id, IF(is_new, 'insert', 'update') AS change, IF(is_new, NULL, differing) AS changed_columns,
       old_total, new_total, is_stale
FROM compared
WHERE is_new OR differing <> ''
