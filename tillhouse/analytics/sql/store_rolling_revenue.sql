WITH calendar AS (
    SELECT store_id, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM fct_sales
    GROUP BY store_id
), days AS (
    SELECT store_id, sale_date AS day, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN ({{ store_days }}) USING (store_id, sale_date)
), totals AS (
    SELECT *,
           CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS 6 PRECEDING) AS DECIMAL(22, 2))
               AS revenue_7d,
           CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY day ROWS 27 PRECEDING) AS DECIMAL(22, 2))
               AS revenue_28d
    FROM days
)
SELECT later.*,
       IF(earlier.revenue_7d > 0, {{ ratio(100 * (later.revenue_7d - earlier.revenue_7d); earlier.revenue_7d) }}, NULL)
           AS wow_growth_pct
FROM totals AS later LEFT JOIN totals AS earlier ON earlier.store_id = later.store_id AND earlier.day = later.day - 7
