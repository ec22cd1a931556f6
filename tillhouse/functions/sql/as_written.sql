-- The double $1 to two places, going by its decimal digits
CASE WHEN abs($1) < 0.001 THEN 0.00 ELSE CAST(CAST($1 AS VARCHAR) AS DECIMAL(12, 2)) END
