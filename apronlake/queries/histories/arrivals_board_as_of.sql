SELECT
    board_time, flight_number, scheduled_arrival_utc, status, status_bucket, origin_icao,
    delay_minutes, ingested_at
FROM (
    SELECT *, date_trunc('hour', scheduled_arrival_utc) + to_hours(unnest(range(-2, 3))) board_time
    FROM ${identified_snapshots}
)
WHERE scheduled_arrival_utc >= board_time - INTERVAL 1 HOUR
    AND scheduled_arrival_utc < board_time + INTERVAL 1 HOUR
    AND ingested_at <= board_time
WINDOW entry AS (PARTITION BY board_time, flight_number, scheduled_arrival_utc)
QUALIFY precedence = max(precedence) OVER entry
