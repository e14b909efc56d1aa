-- Every listed arrival with its two times parsed and its status mapped.
SELECT
    *,
    (SELECT ${parsed_instant} FROM (SELECT scheduled_text AS text)) AS scheduled_arrival_utc,
    (SELECT ${parsed_instant} FROM (SELECT revised_text AS text)) AS revised_arrival_utc,
    CASE
        WHEN provider_status IN ('Arrived', 'Expected', 'Cancelled', 'Delayed')
        THEN lower(provider_status)
        ELSE 'unknown'
    END AS status
FROM ${flatten_arrivals}
