SELECT COLUMNS('^scheduled_arrival_'), unnest(${trend_measures})
FROM ${latest_arrivals}
GROUP BY scheduled_arrival_utc, scheduled_arrival_date, scheduled_arrival_hour
