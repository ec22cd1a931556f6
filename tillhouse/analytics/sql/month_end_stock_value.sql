WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH
    ))) AS month_end
    FROM fct_inventory_snapshots
), held AS (
    SELECT store_id, product_id, month_end, arg_max(on_hand, snapshot_date) AS on_hand
    FROM ({{ daily_stock }}) JOIN month_ends ON snapshot_date <= month_end
    GROUP BY 1, 2, 3
), sold AS (
    SELECT store_id, last_day(sale_date) AS month_end, sum(cost_amount) AS spent FROM fct_sales GROUP BY 1, 2
)
SELECT store_id, month_end,
       count(*) AS products,
       CAST(sum(on_hand) AS BIGINT) AS units,
       CAST(sum(on_hand * CAST(coalesce(cost_price, 0) AS DECIMAL(22, 2))) AS DECIMAL(22, 2)) AS stock_value,
       count(*) FILTER (cost_price IS NULL) AS unpriced_products,
       CAST(coalesce(max(spent), 0) AS DECIMAL(22, 2)) AS cost_of_sales,
       IF(stock_value > 0, cost_of_sales / stock_value, NULL) AS turnover
FROM held LEFT JOIN dim_products USING (product_id) LEFT JOIN sold USING (store_id, month_end)
GROUP BY 1, 2
