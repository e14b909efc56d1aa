SELECT *
FROM ${recent_arrivals}
WHERE status_bucket = 'delayed'
