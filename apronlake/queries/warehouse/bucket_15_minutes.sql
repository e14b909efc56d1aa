SELECT *, stored_bucket IS DISTINCT FROM status_bucket AS changed
FROM (
    SELECT
        flight_number, scheduled_arrival_utc, ingested_at, delay_minutes,
        status_bucket AS stored_bucket,
        CASE
            WHEN delay_minutes IS NULL THEN 'unknown'
            WHEN delay_minutes > 15 THEN 'delayed'
            ELSE 'on_time'
        END AS status_bucket
    FROM ${stage_arrivals}
)
