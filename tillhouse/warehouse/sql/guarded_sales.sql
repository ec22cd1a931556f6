-- The sales fact after a load in which only newer records replace stored sales. New sales have no key here.
WITH actions AS (
    SELECT sale_id,
           CASE WHEN stored.updated_at IS NULL THEN 'inserted'
                WHEN cleaned.updated_at > stored.updated_at THEN 'updated'
                ELSE 'stale' END AS action
    FROM ({{ clean_sales }}) AS cleaned LEFT JOIN fct_sales AS stored USING (sale_id)
), admitted AS (
    SELECT * FROM ({{ clean_sales }}) WHERE sale_id IN (SELECT sale_id FROM actions WHERE action <> 'stale')
)
SELECT fact.*, coalesce(action, 'untouched') AS action
FROM ({{ merged_sales(FROM admitted; {{ loaded_products }}) }}) AS fact LEFT JOIN actions USING (sale_id)
