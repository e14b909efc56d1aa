-- The latest state of those snapshots in "delivered" that came within "allowance", against the
-- latest state "whole" of all of them.
WITH raw_arrivals AS MATERIALIZED (
    FROM delivered
    WHERE ingested_at IS NULL
        OR appended_at <= ingested_at + to_minutes((SELECT minutes FROM allowance))
),
timely AS MATERIALIZED ${latest_arrivals}
SELECT
    (SELECT minutes::DOUBLE FROM allowance) AS allowed_minutes,
    (SELECT count(*) FROM delivered) - (SELECT count(*) FROM raw_arrivals) AS late_snapshots,
    (SELECT count(*) FROM whole) AS flights,
    (SELECT count(*) FROM whole) - (SELECT count(*) FROM timely) AS missing_flights,
    (SELECT count(*) FROM (FROM timely EXCEPT FROM whole)) AS outdated_flights
