-- The field $2 of JSON value $1 if it is written as an integer
CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract($1, $2) AS BIGINT) END
