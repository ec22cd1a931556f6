WITH checked AS (
    SELECT *, concat_ws(',',
        {{ unless('created_at'; created_at IS NOT NULL) }},
        {{ unless('updated_at'; updated_at IS NOT NULL) }}
    ) AS failures
    FROM crm_customers
)
SELECT id, failures = '' AS accepted, nullif(failures, '') AS failed_fields,
       IF(email LIKE '%@%', lower({{ strip(email) }}), NULL) AS email,
       coalesce(city, 'Unknown') AS city,
       coalesce(loyalty_tier, 'Standard') AS loyalty_tier
FROM checked
