WITH records AS (
    SELECT source_name, received_at, CAST(received_at AS DATE) AS received_date, {{ read_time(updated_at) }} AS changed
    FROM (
        SELECT 'sales_csv' AS source_name, seq, updated_at, received_at FROM sales_feed
        UNION SELECT 'products_json', seq, updated_at, received_at FROM product_feed
        UNION SELECT 'inventory_api', seq, updated_at, received_at FROM inventory_feed
    )
), marked AS (
    SELECT *, epoch_us(received_at) - epoch_us(changed) AS lag_micros,
           max(changed) FILTER (changed <= received_at) OVER (
               PARTITION BY source_name ORDER BY received_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) AS mark
    FROM records
    WHERE changed IS NOT NULL
)
SELECT source_name, received_date,
       count(*) AS records,
       count(*) FILTER (lag_micros > 86400000000) AS over_one_day,
       count(*) FILTER (lag_micros < 0) AS ahead_of_clock,
       CAST(floor(CAST(max(lag_micros) AS DECIMAL(25, 0)) * 0.000001) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (changed <= mark) AS behind_earlier_days
FROM marked
GROUP BY 1, 2
