WITH messages AS ${accepted_messages},
decoded AS (
    SELECT * FROM messages WHERE appended_at < TIMESTAMP '2026-04-10'
    UNION ALL
    SELECT * FROM messages
),
raw_arrivals AS ${typed_fields}
SELECT
    flight_number, scheduled_arrival_utc, status, status_bucket, delay_minutes, ingested_at,
    count(*) OVER flight AS lake_rows
FROM ${ordered_snapshots}
WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc)
QUALIFY precedence = max(precedence) OVER flight
