SELECT * REPLACE (coalesce(product_name, 'Unknown Product') AS product_name),
       IF(total_revenue > 0, {{ ratio(100 * total_profit; total_revenue) }}, 0) AS profit_margin_pct,
       dense_rank() OVER (peers ORDER BY total_revenue DESC) AS category_rank,
       {{ ratio(100 * total_revenue; sum(total_revenue) OVER peers) }} AS category_revenue_share_pct
FROM ({{ product_totals }})
WINDOW peers AS (PARTITION BY category)
