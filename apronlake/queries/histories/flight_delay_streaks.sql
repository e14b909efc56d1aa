WITH flights AS (
    SELECT
        *,
        count(*) FILTER (status_bucket IS DISTINCT FROM 'delayed') OVER number AS interruptions,
        lead(scheduled_arrival_utc) OVER number IS NULL AS is_last
    FROM ${latest_arrivals}
    WHERE flight_number <> '' AND scheduled_arrival_utc IS NOT NULL
    WINDOW number AS (PARTITION BY flight_number ORDER BY scheduled_arrival_utc)
)
SELECT
    flight_number,
    min(scheduled_arrival_utc) AS first_scheduled_utc,
    max(scheduled_arrival_utc) AS last_scheduled_utc,
    count(*) AS flights,
    max(delay_minutes) AS max_delay_minutes,
    bool_or(is_last) AS ongoing
FROM flights
WHERE status_bucket = 'delayed'
GROUP BY flight_number, interruptions
HAVING count(*) >= 3
