SELECT sale_id, arg_min(seq, place) AS seq, max(updated_at) AS updated_at, count(*) - 1 AS superseded
FROM ({{ judged_sales }})
WHERE place IS NOT NULL
GROUP BY sale_id
