WITH amounts AS (
    SELECT product_id, store_id, stock_status = 'OVERSTOCK' AS gives,
           CAST(IF(
               gives,
               quantity_on_hand - greatest(CAST(reorder_level AS BIGINT) + 1, ceil(90 * avg_daily_sales_30d)),
               CAST(reorder_level AS BIGINT) + 1 - quantity_on_hand
           ) AS BIGINT) AS amount
    FROM ({{ mart_inventory_balance }})
    WHERE stock_status <> 'OPTIMAL'
), queued AS (
    SELECT *, sum(amount) OVER (PARTITION BY product_id, gives ORDER BY amount DESC, store_id) AS high,
           high - amount AS low
    FROM amounts
    WHERE amount > 0
)
SELECT product_id, offer.store_id AS from_store, need.store_id AS to_store,
       CAST(least(offer.high, need.high) - greatest(offer.low, need.low) AS BIGINT) AS units
FROM queued AS offer JOIN queued AS need USING (product_id)
WHERE offer.gives AND NOT need.gives AND units > 0
