WITH priced AS (
    SELECT sale.*, valid_from, quantity * CAST(coalesce(cost_price, 0.7 * unit_price) AS DECIMAL(25, 3)) AS exact_cost
    FROM ({{ clean_sales }}) AS sale
    ASOF LEFT JOIN ({{ product_price_history }}) AS price
        ON sale.product_id = price.product_id AND CAST(sale_date + 1 AS TIMESTAMP) > valid_from
)
SELECT sale_id, sale_date, product_id, valid_from AS cost_valid_from,
       CAST(round(exact_cost, 2) AS DECIMAL(22, 2)) AS cost_amount,
       CAST(round(total_amount - exact_cost, 2) AS DECIMAL(22, 2)) AS profit_amount
FROM priced
