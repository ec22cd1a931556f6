-- The four sources, each with its stored checkpoint or null
SELECT source_name, last_extracted_at AS checkpoint
FROM (VALUES ('sales_csv'), ('products_json'), ('customers_postgres'), ('inventory_api')) AS sources (source_name)
LEFT JOIN load_state USING (source_name)
