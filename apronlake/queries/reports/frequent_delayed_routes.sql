SELECT airline_icao, origin_icao, count(*) AS approx_delayed_flights
FROM ${delayed_arrivals}
WHERE airline_icao IS NOT NULL AND origin_icao IS NOT NULL
GROUP BY airline_icao, origin_icao
QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()::BIGINT
