WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
    FROM fct_sales
    WHERE customer_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, max(basket) OVER () AS all_baskets FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS baskets_both, max(a.baskets) AS baskets_a, max(b.baskets) AS baskets_b,
       CAST(baskets_both AS DOUBLE) * max(a.all_baskets) / (CAST(baskets_a AS DOUBLE) * baskets_b) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 3
