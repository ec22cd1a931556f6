WITH counts AS (
    SELECT *, min(snapshot_date) FILTER (on_hand > 0) OVER (
               PARTITION BY store_id, product_id ORDER BY snapshot_date DESC
           ) AS restocked_date
    FROM ({{ daily_stock }})
)
SELECT store_id, product_id, min(snapshot_date) AS start_date, count(*) AS snapshots, restocked_date,
       CAST(restocked_date - start_date AS INTEGER) AS days_out
FROM counts
WHERE on_hand <= 0
GROUP BY store_id, product_id, restocked_date
