SELECT id, first_name, last_name, email, phone, city, loyalty_tier, created_at, updated_at
FROM crm_customers
WHERE {{ is_after_checkpoint('customers_postgres'; updated_at) }}
