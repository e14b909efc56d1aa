SELECT scheduled_arrival_date, scheduled_arrival_hour, unnest(${trend_measures})
FROM ${latest_arrivals}
GROUP BY scheduled_arrival_date, scheduled_arrival_hour
