-- The topic's snapshots whose times the raw load can all read.
WITH decoded AS (
    SELECT *, list_count([scheduled_arrival_utc, revised_arrival_utc, ingested_at]) AS times_given
    FROM ${topic_to_lake}
)
SELECT * EXCLUDE (times_given)
FROM ${typed_fields}
WHERE list_count([scheduled_arrival_utc, revised_arrival_utc, ingested_at]) = times_given
