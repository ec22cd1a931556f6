SELECT sale_id, product_id,
       CAST(cost_amount AS DECIMAL(22, 2)) AS old_cost,
       CAST(quantity * CAST(cost_price AS DECIMAL(22, 2)) AS DECIMAL(22, 2)) AS new_cost,
       CAST(profit_amount AS DECIMAL(22, 2)) AS old_profit,
       CAST(total_amount - new_cost AS DECIMAL(22, 2)) AS new_profit
FROM fct_sales JOIN ({{ loaded_products }}) USING (product_id)
WHERE cost_amount = round(0.7 * quantity * CAST(unit_price AS DECIMAL(22, 2)), 2) AND new_cost <> cost_amount
