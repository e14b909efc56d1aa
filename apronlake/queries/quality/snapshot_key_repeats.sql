SELECT
    flight_number,
    scheduled_arrival_utc,
    ingested_at,
    count(*) AS copies,
    count(DISTINCT snapshots) AS variants,
    ingested_at IS NOT DISTINCT FROM
        max(ingested_at) OVER (PARTITION BY flight_number, scheduled_arrival_utc) AS is_newest
FROM ${stage_arrivals} AS snapshots
GROUP BY flight_number, scheduled_arrival_utc, ingested_at
QUALIFY copies > 1
