WITH days AS (
    SELECT
        origin_icao,
        scheduled_arrival_date,
        count(*) AS flights,
        avg(delay_minutes) AS avg_delay_minutes
    FROM ${latest_arrivals}
    WHERE origin_icao IS NOT NULL
        AND scheduled_arrival_utc IS NOT NULL
        AND delay_minutes IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        days.*,
        count(*) AS baseline_days,
        avg(earlier.avg_delay_minutes) AS baseline_mean,
        stddev_samp(earlier.avg_delay_minutes) AS baseline_stddev
    FROM days
    JOIN days AS earlier
        ON earlier.origin_icao = days.origin_icao
        AND days.scheduled_arrival_date - earlier.scheduled_arrival_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (avg_delay_minutes - baseline_mean) / greatest(baseline_stddev, 1) AS score
FROM compared
WHERE baseline_days >= 7 AND score > 3
