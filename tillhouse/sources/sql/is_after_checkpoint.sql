-- Whether an incremental extraction of source $1 takes a record with time $2
((SELECT max(last_extracted_at) FROM load_state WHERE source_name = $1) IS NULL
 OR $2 > (SELECT max(last_extracted_at) FROM load_state WHERE source_name = $1))
