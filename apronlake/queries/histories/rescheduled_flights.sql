WITH RECURSIVE listings AS (
    SELECT
        flight_number,
        scheduled_arrival_utc AS schedule,
        min(ingested_at) AS first_seen,
        max(ingested_at) AS last_seen
    FROM ${identified_snapshots}
    WHERE flight_number <> ''
    GROUP BY ALL
),
links AS (
    SELECT
        flight_number,
        own.schedule,
        first(later.schedule ORDER BY later.first_seen, later.schedule) AS successor
    FROM listings AS own
    JOIN listings AS later USING (flight_number)
    WHERE later.first_seen > own.last_seen
        AND abs(epoch_us(later.schedule) - epoch_us(own.schedule)) <= 180 * 60e6
    GROUP BY ALL
),
paths AS (
    SELECT *, successor AS reached, 1 AS moves FROM links
    UNION ALL
    SELECT paths.flight_number, paths.schedule, paths.successor, links.successor, moves + 1
    FROM paths
    JOIN links ON links.flight_number = paths.flight_number AND links.schedule = paths.reached
)
SELECT
    flight_number,
    schedule AS scheduled_arrival_utc,
    successor AS next_scheduled_utc,
    arg_max(reached, moves) AS final_scheduled_utc,
    max(moves) AS hops,
    (epoch_us(final_scheduled_utc) - epoch_us(schedule)) / 60e6 AS shift_minutes
FROM paths
GROUP BY flight_number, schedule, successor
