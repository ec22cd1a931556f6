WITH runs AS (
    SELECT started_at, json_extract(TRY_CAST(source_metrics AS JSON), '$.sources') AS sources
    FROM load_runs
    WHERE status = 'SUCCESS'
), counters AS (
    SELECT entry.key AS source_name,
           CAST(date_trunc('month', started_at) AS DATE) AS month,
           coalesce({{ json_integer(entry.value; 'extracted') }}, 0) AS taken,
           coalesce({{ json_integer(entry.value; 'dropped') }}, 0) AS lost,
           coalesce({{ json_integer(entry.value; 'duplicates') }}, 0) AS doubled
    FROM runs, json_each(sources) AS entry
    WHERE json_type(sources) = 'OBJECT'
)
SELECT source_name, month,
       count(*) AS runs,
       count(*) FILTER (taken = 0) AS empty_runs,
       CAST(sum(taken) AS BIGINT) AS extracted,
       CAST(sum(lost) AS BIGINT) AS dropped,
       CAST(sum(doubled) AS BIGINT) AS duplicates,
       {{ ratio(100 * sum(lost); sum(taken)) }} AS dropped_pct
FROM counters
GROUP BY 1, 2
