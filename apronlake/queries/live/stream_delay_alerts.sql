WITH raw_arrivals AS ${topic_snapshots}
SELECT
    flight_number,
    scheduled_arrival_utc,
    min(ingested_at) FILTER (delay_minutes > 15) AS raised_at,
    max(delay_minutes) AS peak_delay_minutes,
    last(status ORDER BY precedence) AS current_status,
    last(delay_minutes ORDER BY precedence) AS current_delay_minutes,
    (current_delay_minutes > 15) IS TRUE AS still_delayed
FROM ${identified_snapshots}
GROUP BY flight_number, scheduled_arrival_utc
HAVING peak_delay_minutes > 15
