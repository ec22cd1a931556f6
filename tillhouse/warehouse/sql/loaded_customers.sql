-- The customer dimension after a load. New customers have no key here.
WITH incoming AS (SELECT * RENAME (id AS customer_id) FROM ({{ clean_customers }}))
SELECT * FROM dim_customers ANTI JOIN incoming USING (customer_id)
UNION ALL
SELECT customer_id, stored.customer_key, incoming.full_name, incoming.email, incoming.phone, incoming.city,
       incoming.loyalty_tier, coalesce(stored.created_at, incoming.created_at), incoming.updated_at
FROM incoming LEFT JOIN dim_customers AS stored USING (customer_id)
