SELECT
    origin_icao,
    scheduled_arrival_date,
    count(*) OVER same_day AS day_flights,
    count(*) OVER week AS total_flights,
    count(*) FILTER (status_bucket = 'delayed') OVER week AS delayed_flights,
    avg(delay_minutes) OVER week AS avg_delay_minutes,
    max(delay_minutes) OVER week AS max_delay_minutes
FROM ${latest_arrivals}
WHERE origin_icao IS NOT NULL AND scheduled_arrival_utc IS NOT NULL
WINDOW
    same_day AS (PARTITION BY origin_icao, scheduled_arrival_date),
    week AS (
        PARTITION BY origin_icao
        ORDER BY scheduled_arrival_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    )
QUALIFY row_number() OVER same_day = 1
