SELECT * EXCLUDE (seq, flaw, place) FROM ({{ judged_products }}) WHERE place = 1 AND flaw IS NULL
