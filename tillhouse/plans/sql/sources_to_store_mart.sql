{{ after_load(DATE '2026-01-01'; {{ mart_store_sales }}) }}
