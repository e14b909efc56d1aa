SELECT scheduled_arrival_date, unnest(${trend_measures})
FROM ${latest_arrivals}
GROUP BY scheduled_arrival_date
