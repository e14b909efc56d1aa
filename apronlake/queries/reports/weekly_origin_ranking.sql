WITH totals AS (
    SELECT
        date_trunc('week', scheduled_arrival_date)::DATE AS week_start,
        origin_icao,
        count(*) AS late_flights,
        round(100 * sum(delay_minutes)) / 100 AS total_delay_minutes
    FROM ${latest_arrivals}
    WHERE delay_minutes > 0 AND origin_icao IS NOT NULL AND scheduled_arrival_utc IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT week_start, (row_number() OVER league)::INT AS place, * EXCLUDE (week_start)
    FROM totals
    WINDOW league AS (PARTITION BY week_start ORDER BY total_delay_minutes DESC, origin_icao)
)
SELECT placed.*, earlier.place AS previous_place
FROM placed
LEFT JOIN placed AS earlier
    ON earlier.origin_icao = placed.origin_icao AND earlier.week_start = placed.week_start - 7
WHERE placed.place <= 10
