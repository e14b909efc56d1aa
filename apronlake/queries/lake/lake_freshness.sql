SELECT
    date_trunc('hour', ingested_at) AS ingested_hour,
    count(*) AS snapshots,
    count(*) FILTER (lag > 300) AS late_snapshots,
    quantile_cont(lag, 0.5) AS median_lag_seconds,
    quantile_cont(lag, 0.95) AS p95_lag_seconds,
    max(lag) AS max_lag_seconds
FROM (
    SELECT ingested_at, (epoch_us(committed_at) - epoch_us(ingested_at)) / 1e6 AS lag
    FROM ${checked_lines}
    WHERE reason IS NULL AND ingested_at IS NOT NULL
)
GROUP BY ALL
