SELECT * EXCLUDE (ingested_date, scheduled_arrival_date, scheduled_arrival_hour)
FROM ${latest_arrivals}
