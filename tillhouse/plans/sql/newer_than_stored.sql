-- The records of source $1 whose time $2 is later than that of the row of table $3 with their id $4 as its $5
FROM $1 AS record
WHERE NOT EXISTS (
    FROM (SELECT $5 AS stored_id, updated_at AS stored_at FROM $3) WHERE stored_id = {{ strip($4) }} AND stored_at >= $2
)
