WITH counts AS (
    SELECT *
    FROM fct_inventory_snapshots
    QUALIFY snapshot_key = max(snapshot_key) OVER (PARTITION BY store_id, product_id, snapshot_date)
), intervals AS (
    SELECT later.store_id, later.product_id, later.snapshot_date,
           CAST(earlier.quantity_on_hand AS BIGINT) - later.quantity_on_hand - (
               SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT)
               FROM fct_sales AS sale
               WHERE sale.store_id = later.store_id AND sale.product_id = later.product_id
                 AND sale_date > earlier.snapshot_date AND sale_date <= later.snapshot_date
           ) AS missing_units,
           coalesce(later.last_restock_date <= earlier.snapshot_date, false) AS undisturbed
    FROM counts AS later
    ASOF JOIN counts AS earlier
        ON later.store_id = earlier.store_id AND later.product_id = earlier.product_id
       AND later.snapshot_date > earlier.snapshot_date
)
SELECT store_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       count(*) FILTER (undisturbed OR missing_units > 0) AS counts_compared,
       count(*) - counts_compared AS counts_skipped,
       CAST(sum(greatest(missing_units, 0)) AS BIGINT) AS lost_units,
       CAST(sum(IF(undisturbed, greatest(-missing_units, 0), 0)) AS BIGINT) AS found_units,
       CAST(sum(greatest(missing_units, 0) * coalesce(cost_price, 0)) AS DECIMAL(22, 2)) AS lost_cost
FROM intervals LEFT JOIN dim_products USING (product_id)
GROUP BY 1, 2
