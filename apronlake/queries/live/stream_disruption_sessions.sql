WITH raw_arrivals AS ${topic_snapshots},
delayed AS (
    SELECT *, lag(ingested_at) OVER (PARTITION BY origin_icao ORDER BY ingested_at) AS before
    FROM ${stage_arrivals}
    WHERE delay_minutes > 15 AND origin_icao IS NOT NULL AND ingested_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (ingested_at > before + INTERVAL 30 MINUTES) OVER origin AS episode
    FROM delayed
    WINDOW origin AS (PARTITION BY origin_icao ORDER BY ingested_at)
)
SELECT
    origin_icao,
    min(ingested_at) AS started_at,
    max(ingested_at) AS last_seen_at,
    count(DISTINCT (flight_number, scheduled_arrival_utc)) AS flights,
    max(delay_minutes) AS peak_delay_minutes
FROM numbered
GROUP BY origin_icao, episode
