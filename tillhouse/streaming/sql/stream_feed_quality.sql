SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS deliveries,
       count(DISTINCT seq) AS records,
       count(DISTINCT seq) FILTER (flaw IS NOT NULL) AS invalid,
       count(DISTINCT seq) FILTER (updated_at < received_at - INTERVAL 24 HOURS) AS late,
       {{ ratio(100 * invalid; records) }} AS invalid_pct
FROM ({{ judged_sales }})
GROUP BY 1
