SELECT *
FROM (
    SELECT
        board_id,
        flight_pos,
        polled_at,
        greatest(5, ceil(coalesce(interval_seconds, 300) / 60))::INT AS window_minutes,
        flight.number AS flight_number,
        ${parsed_instant} AS scheduled_arrival_utc
    FROM (SELECT *, flight.arrival.scheduledTime.utc AS text FROM ${board_flights})
)
WHERE scheduled_arrival_utc >= polled_at - to_minutes(window_minutes)
    AND scheduled_arrival_utc < polled_at + to_minutes(window_minutes)
