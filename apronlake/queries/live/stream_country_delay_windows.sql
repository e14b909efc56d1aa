WITH raw_arrivals AS ${topic_snapshots},
windowed AS (
    SELECT
        *,
        (flight_number, scheduled_arrival_utc) AS flight,
        time_bucket(INTERVAL 15 MINUTES, ingested_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM ${identified_snapshots}
)
SELECT
    window_start,
    country,
    count(DISTINCT flight) AS flights,
    count(DISTINCT flight) FILTER (status_bucket = 'delayed') AS delayed_flights,
    max(delay_minutes) AS max_delay_minutes
FROM windowed
LEFT JOIN airports ON icao = origin_icao
GROUP BY ALL
