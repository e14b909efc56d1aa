SELECT origin_icao, unnest(${distribution_measures})
FROM ${latest_arrivals}
GROUP BY origin_icao
