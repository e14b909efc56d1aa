WITH decoded AS ${accepted_messages},
delivered AS MATERIALIZED ${typed_fields},
whole AS MATERIALIZED (WITH raw_arrivals AS (FROM delivered) FROM ${latest_arrivals})
SELECT *
FROM (
    (WITH allowance AS (SELECT 5 AS minutes) FROM ${losses_at_allowance})
    UNION ALL
    (WITH allowance AS (SELECT 60 AS minutes) FROM ${losses_at_allowance})
    UNION ALL
    (WITH allowance AS (SELECT 1440 AS minutes) FROM ${losses_at_allowance})
)
WHERE flights > 0
