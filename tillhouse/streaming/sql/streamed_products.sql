-- The product dimension once the whole catalogue stream is merged. New products have no key here.
WITH winners AS (
    SELECT * EXCLUDE (seq, flaw, place)
    FROM ({{ judged_products }})
    WHERE flaw IS NULL
    QUALIFY place = min(place) OVER (PARTITION BY product_id)
)
SELECT * FROM ({{ merged_products(FROM winners) }})
