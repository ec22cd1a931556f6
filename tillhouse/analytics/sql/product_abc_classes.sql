WITH products AS (
    SELECT product_id, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue, greatest(revenue, 0) AS counted
    FROM fct_sales
    GROUP BY product_id
), ordered AS (
    SELECT *, row_number() OVER best_first AS position, sum(counted) OVER best_first AS reached,
           sum(counted) OVER () AS whole
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position,
       {{ ratio(100 * reached; whole) }} AS cumulative_pct,
       CASE WHEN 100 * (reached - counted) < 80 * whole THEN 'A'
            WHEN 100 * (reached - counted) < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ordered
