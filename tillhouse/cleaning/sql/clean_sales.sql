SELECT * EXCLUDE (seq, received_at, flaw, place) FROM ({{ judged_sales }}) WHERE place = 1 AND flaw IS NULL
