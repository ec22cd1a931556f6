WITH checked AS (
    SELECT seq, upper(payment_method) AS paid_by, concat_ws(',',
        {{ unless('sale_id'; sale_id IS NOT NULL) }},
        {{ unless('sale_date'; sale_date IS NOT NULL) }},
        {{ unless('store_id'; store_id IS NOT NULL) }},
        {{ unless('product_id'; product_id IS NOT NULL) }},
        {{ unless('quantity'; quantity > 0 AND quantity = floor(quantity)) }},
        {{ unless('unit_price'; unit_price > 0) }},
        {{ unless('discount'; given_discount IS NULL OR discount BETWEEN 0 AND 1) }},
        {{ unless('total_amount'; total_amount >= 0) }},
        {{ unless('payment_method'; payment_method IS NOT NULL) }},
        {{ unless('updated_at'; updated_at IS NOT NULL) }}
    ) AS failures
    FROM ({{ parse_sales_feed }})
    JOIN (SELECT DISTINCT seq, nullif(discount, '') AS given_discount FROM sales_feed) USING (seq)
)
SELECT seq, failures = '' AS accepted, nullif(failures, '') AS failed_fields,
       IF(paid_by NOT IN ('CARD', 'CASH', 'QR', 'ONLINE'), 'OTHER', paid_by) AS payment_method
FROM checked
