-- The true counts that the daily sketches estimate.
SELECT
    origin_icao,
    grain,
    CASE grain
        WHEN 'day' THEN ingested_date
        WHEN 'week' THEN date_trunc('week', ingested_date)::DATE
    END AS period_start,
    count(*) AS snapshots,
    count(DISTINCT (flight_number, scheduled_arrival_utc)) AS flights
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM ${identified_snapshots})
WHERE origin_icao IS NOT NULL
GROUP BY ALL
