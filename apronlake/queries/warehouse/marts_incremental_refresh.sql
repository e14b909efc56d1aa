WITH snapshots AS ${raw_and_lake_snapshots},
mart AS (WITH raw_arrivals AS (FROM snapshots) SELECT * FROM ${delay_distribution}),
touched AS (SELECT DISTINCT scheduled_arrival_utc::DATE AS day FROM ${raw_reload})
SELECT
    *,
    EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM scheduled_arrival_utc::DATE) AS rebuilt
FROM mart
