SELECT * EXCLUDE (precedence)
FROM ${ordered_snapshots}
QUALIFY precedence = max(precedence) OVER (PARTITION BY flight_number, scheduled_arrival_utc)
