WITH centred AS (
    SELECT *,
           median(CAST(revenue AS DECIMAL(24, 4))) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS median_revenue
    FROM ({{ store_days }})
)
SELECT *,
       CAST(median(abs(revenue - median_revenue)) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS DECIMAL(24, 4))
           AS mad,
       IF(revenue > median_revenue, 'high', 'low') AS direction
FROM centred
QUALIFY mad > 0 AND abs(revenue - median_revenue) > 5 * mad
