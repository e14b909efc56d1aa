WITH moves AS (
    SELECT
        flight_number,
        scheduled_arrival_utc,
        lag(status) OVER flight AS from_status,
        status AS to_status,
        (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER flight)) / 60e6 AS gap
    FROM ${observations}
    WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at)
)
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    count(DISTINCT (flight_number, scheduled_arrival_utc)) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(gap) AS avg_gap_minutes
FROM moves
WHERE gap IS NOT NULL
GROUP BY from_status, to_status
