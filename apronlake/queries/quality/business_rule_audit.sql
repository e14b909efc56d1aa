SELECT
    ingested_date,
    count(*) AS snapshots,
    count(*) FILTER (
        abs(delay_minutes - computed) > 0.000001 OR (delay_minutes IS NULL) <> (computed IS NULL)
    ) AS wrong_delay,
    count(*) FILTER (
        status_bucket IS DISTINCT FROM
            if(delay_minutes IS NULL, 'unknown', if(delay_minutes > 0, 'delayed', 'on_time'))
    ) AS wrong_bucket_at_0,
    count(*) FILTER (
        status_bucket IS DISTINCT FROM
            if(delay_minutes IS NULL, 'unknown', if(delay_minutes > 15, 'delayed', 'on_time'))
    ) AS wrong_bucket_at_15,
    count(*) FILTER (
        (status IN ('arrived', 'expected', 'cancelled', 'delayed', 'unknown')) IS NOT TRUE
    ) AS wrong_status,
    count(origin_icao) FILTER (origin_icao NOT IN (SELECT icao FROM airports)) AS unlisted_origin,
    count(airline_icao) FILTER (airline_icao NOT IN (SELECT icao FROM airlines)) AS unlisted_airline
FROM (
    SELECT *, (epoch_us(revised_arrival_utc) - epoch_us(scheduled_arrival_utc)) / 60e6 AS computed
    FROM ${stage_arrivals}
)
GROUP BY ingested_date
