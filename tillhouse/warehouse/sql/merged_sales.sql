-- The sales fact after upserting $1 at the costs of products $2. New sales have no key here.
WITH incoming AS ($1), costed AS (
    SELECT incoming.*, quantity * CAST(coalesce(cost_price, 0.7 * unit_price) AS DECIMAL(25, 3)) AS exact_cost
    FROM incoming LEFT JOIN ($2) USING (product_id)
)
SELECT * FROM fct_sales ANTI JOIN incoming USING (sale_id)
UNION ALL BY NAME
SELECT costed.* EXCLUDE (exact_cost), sale_key,
       CAST(round(exact_cost, 2) AS DECIMAL(22, 2)) AS cost_amount,
       CAST(round(costed.total_amount - exact_cost, 2) AS DECIMAL(22, 2)) AS profit_amount
FROM costed LEFT JOIN fct_sales USING (sale_id)
