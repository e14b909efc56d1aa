SELECT
    grouping(origin_icao) = 0 AS by_origin,
    grouping(airline_icao) = 0 AS by_airline,
    grouping(scheduled_arrival_date) = 0 AS by_date,
    origin_icao,
    airline_icao,
    scheduled_arrival_date,
    count(*) AS total_flights,
    count(*) FILTER (status_bucket = 'delayed') AS delayed_flights,
    avg(delay_minutes) AS avg_delay_minutes,
    max(delay_minutes) AS max_delay_minutes
FROM ${latest_arrivals}
GROUP BY CUBE (origin_icao, airline_icao, scheduled_arrival_date)
HAVING count(*) > 0
