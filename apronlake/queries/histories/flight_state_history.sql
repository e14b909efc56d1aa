WITH states AS (
    SELECT *, struct_pack(status, status_bucket, revised_arrival_utc, delay_minutes) AS state
    FROM ${observations}
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER flight AS changed
    FROM states
    WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at)
),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER flight)::INT AS version_no
    FROM changes
    WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY ingested_at)
),
versions AS (
    SELECT
        flight_number, scheduled_arrival_utc, version_no, state.*,
        min(ingested_at) AS valid_from,
        count(*) AS observations
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (observations), lead(valid_from) OVER flight AS valid_to, observations
FROM versions
WINDOW flight AS (PARTITION BY flight_number, scheduled_arrival_utc ORDER BY version_no)
