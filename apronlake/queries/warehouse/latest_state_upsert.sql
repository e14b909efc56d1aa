WITH former AS ${recent_arrivals},
snapshots AS ${raw_and_lake_snapshots},
merged AS (WITH raw_arrivals AS (FROM snapshots) SELECT * FROM ${recent_arrivals})
SELECT
    merged.*,
    CASE
        WHEN known.state IS NULL THEN 'inserted'
        WHEN known.state IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM merged
LEFT JOIN (SELECT former AS state FROM former) AS known
    ON known.state.flight_number IS NOT DISTINCT FROM merged.flight_number
    AND known.state.scheduled_arrival_utc IS NOT DISTINCT FROM merged.scheduled_arrival_utc
