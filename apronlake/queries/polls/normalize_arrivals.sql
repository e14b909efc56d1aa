SELECT
    flight_number, status, airline_name, origin_name, scheduled_arrival_utc, revised_arrival_utc,
    origin_icao, airline_icao,
    (epoch_us(revised_arrival_utc) - epoch_us(scheduled_arrival_utc)) / 60e6 AS delay_minutes,
    CASE
        WHEN delay_minutes IS NULL THEN 'unknown'
        WHEN delay_minutes > 0 THEN 'delayed'
        ELSE 'on_time'
    END AS status_bucket,
    polled_at AS ingested_at
FROM ${timed_listings}
