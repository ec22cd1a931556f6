SELECT store_id,
       count(*) AS shelves,
       count(*) FILTER (stock_status = 'OUT_OF_STOCK') AS out_of_stock,
       count(*) FILTER (stock_status = 'CRITICAL_LOW') AS critical_low,
       count(*) FILTER (stock_status = 'OVERSTOCK') AS overstock,
       count(*) FILTER (stock_status = 'OPTIMAL') AS optimal,
       {{ ratio(100 * (shelves - out_of_stock); shelves) }} AS in_stock_pct
FROM ({{ mart_inventory_balance }})
GROUP BY store_id
