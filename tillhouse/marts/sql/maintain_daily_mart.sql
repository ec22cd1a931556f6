WITH earlier AS ({{ mart_daily_sales }}),
     next_sales AS ({{ merged_sales({{ clean_sales }}; FROM dim_products) }}),
     later AS (WITH fct_sales AS (FROM next_sales) FROM ({{ mart_daily_sales }}))
SELECT later.*,
       CASE WHEN earlier.sale_date IS NULL THEN 'new'
            WHEN later IS DISTINCT FROM earlier THEN 'changed'
            ELSE 'same' END AS change
FROM later LEFT JOIN earlier ON later.sale_date = earlier.sale_date
