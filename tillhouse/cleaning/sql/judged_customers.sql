-- Every CRM row with its cleaned values, its own flaw, and its place among the versions of its customer
WITH typed AS (
    SELECT *,
           id AS raw_id,
           {{ tidy_name(first_name) }} AS given_name,
           {{ tidy_name(last_name) }} AS family_name,
           lower({{ strip(email) }}) AS address,
           {{ strip(phone) }} AS dialled
    FROM crm_customers
)
SELECT raw_id,
       {{ strip(raw_id) }} AS id,
       given_name AS first_name,
       family_name AS last_name,
       given_name || ' ' || family_name AS full_name,
       IF(address LIKE '%@%' AND address LIKE '%.%', address, NULL) AS email,
       IF(dialled IN ('', 'nan', 'None'), NULL, dialled) AS phone,
       coalesce({{ tidy_name(city) }}, 'Unknown') AS city,
       coalesce({{ tidy_name(loyalty_tier) }}, 'Standard') AS loyalty_tier,
       coalesce(created_at, updated_at) AS created_at,
       updated_at,
       IF(updated_at IS NULL, 'bad_updated_at', NULL) AS flaw,
       CASE WHEN updated_at IS NOT NULL THEN row_number() OVER (
           PARTITION BY {{ strip(raw_id) }} ORDER BY updated_at DESC NULLS LAST, raw_id DESC
       ) END AS place
FROM typed
