SELECT
    flight_number,
    scheduled_arrival_utc,
    delay_minutes,
    count(*) OVER around - 1 AS nearby_flights,
    count(*) OVER ahead AS prior_flights,
    count(*) FILTER (status_bucket = 'delayed') OVER ahead AS prior_delayed_flights
FROM ${latest_arrivals}
WHERE scheduled_arrival_utc IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
WINDOW
    around AS (
        ORDER BY scheduled_arrival_utc
        RANGE BETWEEN INTERVAL 15 MINUTES PRECEDING AND INTERVAL 15 MINUTES FOLLOWING
    ),
    ahead AS (
        ORDER BY scheduled_arrival_utc
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
