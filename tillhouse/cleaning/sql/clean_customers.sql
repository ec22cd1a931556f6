SELECT * EXCLUDE (raw_id, flaw, place) FROM ({{ judged_customers }}) WHERE place = 1
