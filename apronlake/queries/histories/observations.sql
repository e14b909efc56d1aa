-- One snapshot per flight and poll.
SELECT * EXCLUDE (precedence)
FROM ${identified_snapshots}
WINDOW poll AS (PARTITION BY flight_number, scheduled_arrival_utc, ingested_at)
QUALIFY precedence = max(precedence) OVER poll
