WITH gaps AS (
    SELECT sale.*, CAST(unit_price - retail_price AS DECIMAL(22, 2)) AS gap
    FROM ({{ clean_sales }}) AS sale
    ASOF LEFT JOIN ({{ product_price_history }}) AS price
        ON sale.product_id = price.product_id AND CAST(sale_date + 1 AS TIMESTAMP) > valid_from
)
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       count(*) AS sales,
       count(*) - count(gap) AS unlisted,
       count(*) FILTER (gap < 0) AS below_list,
       count(*) FILTER (gap > 0) AS above_list,
       CAST(sum(greatest(-gap, 0) * quantity) AS DECIMAL(22, 2)) AS below_list_amount,
       CAST(sum(greatest(gap, 0) * quantity) AS DECIMAL(22, 2)) AS above_list_amount
FROM gaps
GROUP BY 1, 2
