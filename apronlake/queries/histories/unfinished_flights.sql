WITH flights AS (
    SELECT
        flight_number, scheduled_arrival_utc, status, origin_icao, ingested_at,
        coalesce(revised_arrival_utc, scheduled_arrival_utc) AS due_at,
        (epoch_us(max(ingested_at) OVER ()) - epoch_us(due_at)) / 60e6 AS overdue_minutes,
        count(DISTINCT ingested_at) OVER flight AS polls_seen
    FROM ${ordered_snapshots}
    WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc)
    QUALIFY precedence = max(precedence) OVER flight
)
SELECT *
FROM flights
WHERE overdue_minutes > 60 AND (status IN ('arrived', 'cancelled')) IS NOT TRUE
