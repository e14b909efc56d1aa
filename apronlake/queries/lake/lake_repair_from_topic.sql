WITH held AS (SELECT * EXCLUDE (ingested_date) FROM ${raw_reload}),
missing AS (FROM ${loadable_snapshots} EXCEPT FROM held),
restored AS (
    WITH raw_arrivals AS (FROM missing)
    SELECT flight_number, scheduled_arrival_utc, count(*) AS restored_snapshots
    FROM ${stage_arrivals}
    GROUP BY ALL
),
former AS (WITH raw_arrivals AS (FROM held) SELECT * FROM ${recent_arrivals}),
repaired AS (
    WITH raw_arrivals AS (FROM held UNION ALL FROM missing) SELECT * FROM ${recent_arrivals}
)
SELECT
    restored.*,
    repaired.status, repaired.status_bucket, repaired.delay_minutes, repaired.ingested_at,
    CASE
        WHEN known.state IS NULL THEN 'added'
        WHEN known.state IS DISTINCT FROM repaired THEN 'corrected'
        ELSE 'unchanged'
    END AS effect
FROM restored
JOIN repaired
    ON repaired.flight_number IS NOT DISTINCT FROM restored.flight_number
    AND repaired.scheduled_arrival_utc IS NOT DISTINCT FROM restored.scheduled_arrival_utc
LEFT JOIN (SELECT former AS state FROM former) AS known
    ON known.state.flight_number IS NOT DISTINCT FROM restored.flight_number
    AND known.state.scheduled_arrival_utc IS NOT DISTINCT FROM restored.scheduled_arrival_utc
