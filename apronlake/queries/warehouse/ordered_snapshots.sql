-- Staged snapshots in one total order: of any two, the one with the greater precedence wins.
SELECT
    *,
    -row_number() OVER (
        ORDER BY
            ingested_at DESC NULLS LAST,
            status DESC NULLS LAST,
            status_bucket DESC NULLS LAST,
            airline_name DESC NULLS LAST,
            airline_icao DESC NULLS LAST,
            origin_name DESC NULLS LAST,
            origin_icao DESC NULLS LAST,
            revised_arrival_utc DESC NULLS LAST,
            delay_minutes DESC NULLS LAST
    ) AS precedence
FROM ${stage_arrivals}
