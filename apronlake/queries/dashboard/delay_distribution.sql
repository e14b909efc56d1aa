SELECT scheduled_arrival_utc, origin_icao, origin_name, unnest(${distribution_measures})
FROM ${latest_arrivals}
GROUP BY scheduled_arrival_utc, origin_icao, origin_name
