-- The staged snapshots that have a number, a schedule and a poll time, with their precedence.
SELECT *
FROM ${ordered_snapshots}
WHERE flight_number IS NOT NULL AND scheduled_arrival_utc IS NOT NULL AND ingested_at IS NOT NULL
