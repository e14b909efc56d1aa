-- The flights that the delay-risk model is tried out on, with what became of them.
SELECT flight_number, scheduled_arrival_utc, status_bucket = 'delayed' AS is_delayed
FROM ${latest_arrivals}
WHERE flight_number IS NOT NULL
    AND scheduled_arrival_utc >= TIMESTAMP '2026-03-16'
    AND status_bucket IN ('on_time', 'delayed')
