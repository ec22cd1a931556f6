WITH products AS (
    SELECT product_id, CAST(date_trunc('month', sale_date) + to_years(shift) AS DATE) AS month,
           CAST(sum(quantity * (1 - shift)) AS BIGINT) AS units,
           CAST(sum(quantity * shift) AS BIGINT) AS old_units,
           sum(total_amount * (1 - shift)) AS takings,
           sum(total_amount * shift) AS old_takings
    FROM (SELECT *, unnest([0, 1]) AS shift FROM fct_sales)
    WHERE sale_date + to_years(shift) <= DATE '2025-03-31'
    GROUP BY 1, 2
), effects AS (
    SELECT *, units > 0 AND old_units > 0 AS comparable,
           IF(comparable, {{ ratio((units - old_units) * old_takings; old_units) }}, 0) AS by_volume,
           IF(comparable, 0, takings - old_takings) AS by_range
    FROM products
    WHERE month IN (SELECT month FROM products GROUP BY month HAVING max(units) > 0 AND max(old_units) > 0)
)
SELECT coalesce(category, 'General') AS category, month,
       CAST(sum(old_takings) AS DECIMAL(22, 2)) AS prior_revenue,
       CAST(sum(by_volume) AS DECIMAL(22, 2)) AS volume_effect,
       CAST(sum(takings - old_takings - by_volume - by_range) AS DECIMAL(22, 2)) AS price_effect,
       CAST(sum(by_range) AS DECIMAL(22, 2)) AS range_effect,
       CAST(sum(takings) AS DECIMAL(22, 2)) AS revenue
FROM effects LEFT JOIN dim_products USING (product_id)
GROUP BY 1, 2
