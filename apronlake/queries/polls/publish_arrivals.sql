SELECT * REPLACE (
    replace(strftime(scheduled_arrival_utc, '%xT%X.%f+00:00'), '.000000', '')
        AS scheduled_arrival_utc,
    replace(strftime(revised_arrival_utc, '%xT%X.%f+00:00'), '.000000', '') AS revised_arrival_utc,
    replace(strftime(ingested_at, '%xT%X.%f+00:00'), '.000000', '') AS ingested_at
)
FROM ${normalize_arrivals}
