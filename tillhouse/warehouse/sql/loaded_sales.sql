{{ merged_sales({{ clean_sales }}; {{ loaded_products }}) }}
