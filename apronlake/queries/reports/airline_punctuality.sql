SELECT
    airline_icao,
    airlines.airline_name,
    count(*) AS total_flights,
    count(*) FILTER (status = 'cancelled') AS cancelled_flights,
    count(delay) AS measured_flights,
    avg((delay <= 0)::INT) AS on_time_share,
    avg((delay <= 15)::INT) AS within_15_share,
    quantile_cont(delay, 0.5) AS median_delay_minutes,
    quantile_cont(delay, 0.9) AS p90_delay_minutes
FROM (SELECT *, if(status = 'cancelled', NULL, delay_minutes) AS delay FROM ${latest_arrivals})
LEFT JOIN airlines ON icao = airline_icao
GROUP BY ALL
