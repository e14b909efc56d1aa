SELECT
    ingested_date,
    count(*) AS row_count,
    count(*) FILTER (lower(status_bucket) = 'delayed') AS delayed_rows,
    max(ingested_at) AS last_ingested_at,
    count(DISTINCT increment)::INT AS times_loaded,
    max(increment) AS last_round
FROM (
    SELECT
        *,
        CASE
            WHEN committed_at < TIMESTAMP '2026-03-31' THEN 1
            WHEN committed_at < TIMESTAMP '2026-04-04' THEN 2
            ELSE 3
        END AS increment
    FROM ${checked_lines}
    WHERE reason IS NULL
)
GROUP BY ALL
