WITH typed AS (
    SELECT DISTINCT *, {{ read_number(quantity_on_hand) }} AS on_hand, {{ read_number(reorder_level) }} AS minimum
    FROM inventory_feed
), checked AS (
    SELECT seq, concat_ws(',',
        {{ unless('store_id'; store_id IS NOT NULL) }},
        {{ unless('product_id'; product_id IS NOT NULL) }},
        {{ unless('quantity_on_hand'; on_hand >= 0 AND on_hand = floor(on_hand)) }},
        {{ unless('reorder_level'; minimum >= 0 AND minimum = floor(minimum)) }},
        {{ unless('last_restock_date'; last_restock_date IS NULL OR {{ read_time(last_restock_date) }} IS NOT NULL) }},
        {{ unless('updated_at'; {{ read_time(updated_at) }} IS NOT NULL) }}
    ) AS failures
    FROM typed
)
SELECT seq, failures = '' AS accepted, nullif(failures, '') AS failed_fields FROM checked
