SELECT
    *,
    flights / sum(flights) OVER (PARTITION BY origin_icao) AS share,
    sum(flights) OVER (PARTITION BY origin_icao ORDER BY band)
        / sum(flights) OVER (PARTITION BY origin_icao) AS cumulative_share
FROM (
    SELECT
        origin_icao,
        len([e FOR e IN [-15, 0, 15, 30, 60, 120, 180] IF e < delay_minutes])::INT AS band,
        count(*) AS flights
    FROM ${latest_arrivals}
    WHERE delay_minutes IS NOT NULL
    GROUP BY ALL
)
