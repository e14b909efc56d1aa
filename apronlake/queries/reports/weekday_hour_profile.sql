WITH week AS (
    SELECT (range // 24 + 1)::INT AS local_weekday, (range % 24)::INT AS local_hour FROM range(168)
),
flights AS (
    SELECT *, scheduled_arrival_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' AS clock
    FROM ${latest_arrivals}
)
SELECT
    week.*,
    count(clock) AS total_flights,
    count(*) FILTER (status_bucket = 'delayed') AS delayed_flights,
    avg(delay_minutes) AS avg_delay_minutes
FROM week
LEFT JOIN flights ON local_weekday = isodow(clock) AND local_hour = hour(clock)
GROUP BY ALL
