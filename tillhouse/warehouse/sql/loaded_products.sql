{{ merged_products({{ clean_products }}) }}
