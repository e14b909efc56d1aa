WITH decoded AS (SELECT appended_at, accepted, unnest(${message_fields}) FROM ${message_documents})
SELECT
    time_bucket(INTERVAL 5 MINUTES, appended_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (NOT accepted) AS rejected,
    count(*) FILTER (accepted AND flight_number IS NULL) AS null_flight_number,
    count(*) FILTER (accepted AND ingested_at IS NULL) AS null_ingested_at,
    count(*) FILTER (lower(status_bucket) NOT IN ('on_time', 'delayed', 'unknown')) AS bad_bucket,
    count(*) FILTER (appended_at > ingested_at + INTERVAL 300 SECONDS) AS late_snapshots
FROM ${typed_fields}
GROUP BY ALL
