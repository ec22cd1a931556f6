SELECT source_name, record_id, IF(place > 1, 'superseded', flaw) AS reason, count(*) AS copies
FROM ({{ judged_records }})
WHERE NOT is_kept
GROUP BY ALL
