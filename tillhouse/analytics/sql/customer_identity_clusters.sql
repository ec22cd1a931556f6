WITH RECURSIVE contacts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub FROM dim_customers WHERE email <> ''
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY phone) FROM dim_customers WHERE phone <> ''
), links (here, there) AS (
    SELECT customer_id, hub FROM contacts UNION SELECT hub, customer_id FROM contacts
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT origin, there FROM reached JOIN links ON here = customer_id WHERE origin < there
), clusters AS (
    SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id
)
SELECT customer_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       min(created_at) OVER (PARTITION BY cluster_id) AS first_created_at
FROM clusters JOIN dim_customers USING (customer_id)
