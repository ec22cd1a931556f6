-- Summary $1 for a snapshot history that also holds the stock counts $2
WITH extra AS (
    SELECT 'inventory_api' AS name, count(*) AS more_rows, CAST(sum(quantity_on_hand) AS BIGINT) AS more_units FROM ($2)
)
SELECT summary.* REPLACE (
           table_rows + coalesce(more_rows, 0) AS table_rows,
           CAST(control_total + coalesce(more_units, 0) AS DECIMAL(22, 2)) AS control_total
       )
FROM ($1) AS summary LEFT JOIN extra USING (name)
