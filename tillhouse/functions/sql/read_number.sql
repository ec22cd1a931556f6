-- The number below 1e9 that text $1 states, or null
CASE WHEN regexp_full_match({{ strip($1) }}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND abs(TRY_CAST({{ strip($1) }} AS DOUBLE)) < 1e9
     THEN TRY_CAST({{ strip($1) }} AS DOUBLE) END
