-- The sales fact once the whole till stream is merged. New sales have no key here.
WITH winners AS (
    SELECT * EXCLUDE (seq, received_at, flaw, place)
    FROM ({{ judged_sales }})
    WHERE flaw IS NULL
    QUALIFY place = min(place) OVER (PARTITION BY sale_id)
)
SELECT * FROM ({{ merged_sales(FROM winners; FROM dim_products) }})
