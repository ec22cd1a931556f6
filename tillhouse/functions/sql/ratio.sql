-- $1 / $2 to two places, half away from zero, in integers because DuckDB divides decimals as doubles
CAST(0.01 * CAST(
    sign($1) * sign($2) * (
        (abs(CAST(($1) * 20000 AS HUGEINT)) + abs(CAST(($2) * 100 AS HUGEINT)))
        // nullif(abs(CAST(($2) * 200 AS HUGEINT)), 0)
    ) AS DECIMAL(30, 0)
) AS DECIMAL(22, 2))
